"""Vehicle registry workbooks: discovery in a folder listing and header resolution.

Registries are spreadsheets kept by hand, so every sheet names its columns
differently.  Discovery picks the workbooks by fixed file patterns; header
resolution finds, per sheet, which column holds the plate, the value and
the two years, and emits those cell texts per data row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.text import trim_ws

# File patterns of registry workbooks, relative to the shared fleet folder.
# '*' stays within one folder level, '**/' spans zero or more levels.
REGISTRY_PATTERNS = [
    "COOPFROTA_Base_Veiculos_Unificada.xlsx",
    "*Base_Veiculos_Unificada*.xlsx",
    "backup_unused*/COOPFROTA_Base_Veiculos_Unificada.xlsx",
    "backup_unused*/**/*RELATÓRIO DE VEÍCULOS ATIVOS*.xlsx",
    "**/*RELATÓRIO DE VEÍCULOS ATIVOS*.xlsx",
]

# Header aliases per field in priority order, compared after trimming and
# lowercasing the sheet's headers.
PLATE_ALIASES = ["PLACA", "Placa", "placa", "LICENSE_PLATE", "License Plate"]
VALUE_ALIASES = ["VALOR_EQUIPAMENTO", "Valor Equipamento", "EQUIPMENT_VALUE", "VALOR FIPE", "Valor Fipe", "FIPE"]
MANUF_YEAR_ALIASES = ["Ano Fabricação", "Ano Fabricacao", "MANUFACTURE_YEAR", "ANO FABRICACAO"]
MODEL_YEAR_ALIASES = ["Ano Modelo", "MODEL_YEAR", "ANO MODELO"]

# Plate texts that are summary or header rows rather than vehicles.
NON_PLATES = ["", "NAN", "NONE", "TOTAL", "PLACA"]

_REGEX_SPECIAL = set(".^$*+?()[]{}|\\")


def _literal(text: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def glob_regex(base_dir: str, pattern: str) -> str:
    """Anchored regular expression of a folder-relative glob pattern."""
    out = []
    i = 0
    while i < len(pattern):
        if pattern.startswith("**/", i):
            out.append("(?:[^/]*/)*")
            i += 3
        elif pattern[i] == "*":
            out.append("[^/]*")
            i += 1
        else:
            out.append(_literal(pattern[i]))
            i += 1
    return "^" + _literal(base_dir.rstrip("/") + "/") + "".join(out) + r"\z"


def discover_registries(files: DataFrame, base_dir: str, patterns: list[str] = REGISTRY_PATTERNS) -> DataFrame:
    """Files of a listing ``(file_id, path, ...)`` that match any pattern, each once.

    Matching is case-sensitive on the exact code points of the path, so a
    decomposed accent or a lowercase name does not match.
    """
    cond = None
    for p in patterns:
        c = F.col("path").rlike(glob_regex(base_dir, p))
        cond = c if cond is None else (cond | c)
    return files.filter(cond)


def _resolve(headers_norm: Column, aliases: list[str]) -> Column:
    """1-based index of the header matching the first alias that occurs.

    Among equal headers the rightmost wins.
    """
    reversed_headers = F.reverse(headers_norm)
    out = None
    for alias in aliases:
        hit = F.array_position(reversed_headers, F.lit(alias.lower()))
        idx = F.when(hit > 0, F.size(headers_norm) - hit + 1)
        out = idx if out is None else F.coalesce(out, idx)
    return out.cast("int")


def resolve_sheet_columns(sheets: DataFrame) -> DataFrame:
    """Add ``plate_idx``, ``value_idx``, ``manuf_idx``, ``model_idx`` to sheets."""
    with_norm = sheets.withColumn("_headers_norm", F.transform("headers", lambda h: F.lower(trim_ws(h))))
    norm = F.col("_headers_norm")
    return with_norm.withColumns({
        "plate_idx": _resolve(norm, PLATE_ALIASES),
        "value_idx": _resolve(norm, VALUE_ALIASES),
        "manuf_idx": _resolve(norm, MANUF_YEAR_ALIASES),
        "model_idx": _resolve(norm, MODEL_YEAR_ALIASES),
    }).drop("_headers_norm")


def conform_registry(discovered: DataFrame, sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Cell texts under the resolved plate, value and year headers, per data row.

    Only readable sheets (non-null headers) with a plate header of
    discovered files take part.  The sheet table has one row per sheet, far
    smaller than the cells, so the join is left to adaptive execution to
    broadcast.
    """
    resolved = (
        resolve_sheet_columns(sheets.filter(F.col("headers").isNotNull()))
        .join(discovered.select("file_id"), "file_id", "left_semi")
        .filter(F.col("plate_idx").isNotNull())
        .select("file_id", "sheet_no", "plate_idx", "value_idx", "manuf_idx", "model_idx")
    )

    def cell(idx: str) -> Column:
        return F.when(F.col(idx).isNotNull(), F.try_element_at("cells", F.col(idx)))

    return cells.join(resolved, ["file_id", "sheet_no"]).select(
        "file_id", "sheet_no", "row_no",
        cell("plate_idx").alias("plate_text"),
        cell("value_idx").alias("value_text"),
        cell("manuf_idx").alias("manuf_text"),
        cell("model_idx").alias("model_text"),
    )

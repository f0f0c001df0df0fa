"""Ledger workbooks delivered under their own headers.

Suppliers name the ledger's columns differently.  Known headers are mapped to
the ledger's columns, missing ones get their defaults, and workbooks that can't be
used are reported while all others load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_SHEET = "MASTER_DATA"

# Headers of each ledger column, the preferred one first.
HEADERS = {
    "month": ["MONTH_LABEL"],
    "month_date": ["MONTH", "MONTH_DATE"],
    "plate": ["PLACA", "LICENSE_PLATE"],
    "equip_value": ["Valor Equipamento", "EQUIPMENT_VALUE"],
    "equip_type": ["Cavalo/Carreta", "EQUIPMENT_TYPE"],
    "brand": ["Marca", "EQUIPMENT_BRAND"],
    "model": ["Modelo", "EQUIPMENT_MODEL"],
    "manuf_year": ["Ano Fabricação", "MANUFACTURE_YEAR"],
    "model_year": ["Ano Modelo", "MODEL_YEAR"],
    "entry_type": ["TIPO_LANCAMENTO", "ENTRY_TYPE"],
    "amount": ["VALOR", "TRANSACTION_AMOUNT"],
    "fund": ["FUNDO"],
}
# Columns that read "Unknown" in a sheet that has none of their headers.
LABELS = ["month", "plate", "equip_type", "brand", "model", "entry_type"]


def header_position(headers: Column, column: str) -> Column:
    """1-based place of a ledger column in a header row, or null."""
    return F.coalesce(*(F.nullif(F.array_position(headers, F.lit(h)), F.lit(0)) for h in HEADERS[column])).cast("int")


def header_places(headers: Column) -> Column:
    """The place of every ledger column in a header row, as a struct."""
    return F.struct(*(header_position(headers, c).alias(c) for c in HEADERS))


def ledger_cell(column: str, places: Column) -> Column:
    """The text of a ledger column among a row's ``cells``, null if empty, or its default if the sheet has none of its headers."""
    at = places[column]
    text = F.nullif(F.try_element_at("cells", at), F.lit(""))
    return F.when(at.isNotNull(), text).otherwise(F.lit("Unknown" if column in LABELS else None))


def knows_header(headers: str) -> Column:
    """Whether a header row has any of the ledger's headers."""
    return F.coalesce(F.arrays_overlap(headers, F.array(*(F.lit(h) for names in HEADERS.values() for h in names))), F.lit(False))


def conform_ledger(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """The ledger's columns for every data row of every readable ledger sheet, texts unchanged."""
    places = sheets.filter((F.col("sheet_name") == LEDGER_SHEET) & F.col("headers").isNotNull()).select(
        "book_id", "sheet_no", header_places(F.col("headers")).alias("at"))
    return cells.join(places, ["book_id", "sheet_no"]).select(
        "book_id", "sheet_no", "row_no", *(ledger_cell(c, F.col("at")).alias(c) for c in HEADERS))


def ledger_problems(sheets: DataFrame) -> DataFrame:
    """``book_id`` and ``problem`` of every workbook without a readable ledger sheet, or without any known header."""
    readable = (F.col("sheet_name") == LEDGER_SHEET) & F.col("headers").isNotNull()
    known = knows_header("headers")
    books = sheets.groupBy("book_id").agg(F.coalesce(F.bool_or(readable), F.lit(False)).alias("readable"),
                                          F.coalesce(F.bool_or(readable & known), F.lit(False)).alias("known"))
    return books.filter("not known").select(
        "book_id", F.when(F.col("readable"), "no known header").otherwise("no readable ledger sheet").alias("problem"))

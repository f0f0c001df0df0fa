"""Typing, cleaning and validation of billing ledger lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.months import UNPARSED_YEAR, month_key
from fleetcost.functions.text import (
    UNKNOWN_LABEL,
    is_numeric,
    normalize_equipment_type,
    normalize_plate,
    to_decimal,
    to_double,
    trim_ws,
)

CLEAN_COLUMNS = [
    "row_seq", "file_id", "month", "plate", "amount", "equip_value", "equip_type",
    "brand", "model", "manuf_year", "model_year", "entry_type", "fund",
]


# Lines that one task should hold while it drops copies, at about 600 bytes each.
ROWS_PER_TASK = 500_000


def spread_by_row(raw: DataFrame, rows: int = 0) -> DataFrame:
    """Hash-partition raw lines by ``row_seq``.

    This is the shuffle that removing re-sent copies needs anyway; doing it
    first lets the text typing run on every reduce task rather than on
    however few tasks the input files allow, and ``row_seq`` spreads evenly
    however skewed plates or months are.  A table of so many ``rows`` that the
    session's partitions would get too large is dealt over more of them.
    """
    parts = -(-rows // ROWS_PER_TASK)
    if parts > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return raw.repartition(parts, "row_seq")
    return raw.repartition("row_seq")


def drop_resent_copies(lines: DataFrame) -> DataFrame:
    """Keep one line per ``row_seq``; the loader's re-sent lines are exact copies.

    Because copies are equal in every column, a plain ``distinct`` removes
    them as a hash aggregate (keeping one arbitrary row per ``row_seq``
    would need a sort-based ``first``).  On lines already partitioned by
    ``row_seq`` it adds no shuffle.
    """
    return lines.distinct()


def clean_columns() -> dict[str, Column]:
    return {
        "row_seq": F.col("row_seq"),
        "file_id": F.col("file_id"),
        "month": F.col("month_label"),
        "plate": normalize_plate("plate"),
        "amount": F.coalesce(to_decimal("amount"), F.lit(0).cast("decimal(38,6)")),
        "equip_value": F.coalesce(to_decimal("equip_value"), F.lit(0).cast("decimal(38,6)")),
        "equip_type": normalize_equipment_type("equip_type"),
        "brand": F.coalesce(F.col("brand"), F.lit(UNKNOWN_LABEL)),
        "model": F.coalesce(F.col("model"), F.lit(UNKNOWN_LABEL)),
        "manuf_year": to_double("manuf_year"),
        "model_year": to_double("model_year"),
        "entry_type": F.coalesce(F.col("entry_type"), F.lit(UNKNOWN_LABEL)),
        "fund": F.col("fund"),
    }


def clean_ledger(raw: DataFrame, dedupe: bool = True, rows: int = 0, **more: Column) -> DataFrame:
    """Typed ledger lines, one per ``row_seq``, with ``more`` columns made from the raw ones.

    ``rows`` is the size of a large table, if known; it bounds the memory of a task.

    Unreadable amounts and values become 0 (negatives are kept as
    reversals), unreadable years null, missing labels ``Desconhecido``.
    """
    cols = [column.alias(name) for name, column in {**clean_columns(), **more}.items()]
    if not dedupe:
        return raw.select(*cols)
    return drop_resent_copies(spread_by_row(raw, rows).select(*cols))


def backfill_line_values(clean: DataFrame) -> DataFrame:
    """Fill each line's value <= 0 from the plate's largest value in the ledger.

    The plate maximum spans every month, lines without a month included.
    It is computed as a partial aggregate by plate and joined back, so a
    plate holding a large share of the lines only sends one row per map
    task through the aggregation shuffle.
    """
    plate_max = clean.groupBy("plate").agg(F.max("equip_value").alias("plate_max"))
    v = F.col("equip_value")
    return clean.join(plate_max, "plate", "left").select(
        "row_seq", "plate",
        F.when(v > 0, v).when(F.col("plate_max") > 0, F.col("plate_max")).otherwise(v).alias("equip_value"),
    )


# Reason codes of ledger lines that need a look.
PROBLEM_CODES = [
    "amount_missing", "amount_unparsed", "month_missing", "month_unparsed",
    "plate_missing", "plate_summary", "value_unparsed",
]


def validate_ledger(raw: DataFrame) -> DataFrame:
    """Lines with problems, each with its sorted reason codes.

    Flagging removes nothing from the facts; it only lists lines for a
    quarantine table.
    """
    lines = drop_resent_copies(spread_by_row(
        raw.select("row_seq", "file_id", "month_label", "plate", "amount", "equip_value")))
    key = month_key("month_label")
    plate_trim = trim_ws("plate")
    value_trim = trim_ws("equip_value")
    checks = {
        "amount_missing": F.col("amount").isNull(),
        "amount_unparsed": F.col("amount").isNotNull() & ~is_numeric("amount"),
        "month_missing": F.col("month_label").isNull(),
        "month_unparsed": F.col("month_label").isNotNull()
        & ((key["year"] == UNPARSED_YEAR) | (key["month_no"] == 0)),
        "plate_missing": F.col("plate").isNull() | (plate_trim == ""),
        "plate_summary": normalize_plate("plate") == "TOTAL",
        "value_unparsed": F.col("equip_value").isNotNull() & (value_trim != "") & ~is_numeric("equip_value"),
    }
    codes = F.array(*[F.when(F.coalesce(checks[c], F.lit(False)), F.lit(c)) for c in PROBLEM_CODES])
    problems = F.array_sort(F.filter(codes, lambda x: x.isNotNull()))
    return (
        lines.select("row_seq", "file_id", problems.alias("problems"))
        .filter(F.size("problems") > 0)
    )


def first_by_row(value: str, order: str = "row_seq") -> Column:
    """Value of the first line in ``order`` where it is non-null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


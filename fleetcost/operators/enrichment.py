"""Registry lookups and the monthly facts rollup.

The facts table has one row per (billing month, plate).  Everything that
spans a plate (value backfill, registry fill) is applied *after* the lines
are rolled up to (month, plate), because the per-line rules reduce to a
few per-group aggregates:

* a line's value ``v <= 0`` takes the plate maximum ``P`` if ``P > 0``, so
  the group maximum after backfill is ``P`` when the group has any line
  ``<= 0`` and ``P > 0``, else the group's own maximum; with ``P <= 0``
  every line of the plate is ``<= 0`` and takes the registry value if any;
* a year null or ``<= 0`` takes the registry year ``R`` when ``R`` is
  known, so the first filled year by ``row_seq`` is the first line's year
  when positive, else ``R``; without ``R`` it is the first non-null year.

Rolling up first means the hot plate's lines are combined map-side by
partial aggregation; only one row per (month, plate) and map task crosses
the shuffle, and the plate-wide steps run on the much smaller facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.ages import AS_OF_YEAR, age_bucket, base_year, vehicle_age
from fleetcost.functions.text import normalize_plate, to_decimal, to_double
from fleetcost.operators.cleaning import first_by_row
from fleetcost.sources.registry import NON_PLATES

FACT_COLUMNS = [
    "month", "plate", "current_payment", "equip_value", "equip_type", "brand", "model",
    "manuf_year", "model_year", "entry_type", "fund", "age", "age_bucket",
]


# --------------------------------------------------------------------------
# Registry lookups
# --------------------------------------------------------------------------

def is_vehicle_plate(plate: str) -> Column:
    """Whether a normalised plate can be a vehicle's, unlike texts of summary rows such as ``TOTAL``."""
    return ~F.col(plate).isin(*NON_PLATES)


def registry_rows(conformed: DataFrame) -> DataFrame:
    """Typed registry rows with their counting flags.

    ``value_ok``: a real plate with value > 0.  ``years_ok``: a real plate
    with at least one readable year (years <= 0 count).
    """
    plate = normalize_plate("plate_text")
    real_plate = ~plate.isin(*NON_PLATES)
    value = to_decimal("value_text")
    manuf = to_double("manuf_text")
    model = to_double("model_text")
    return conformed.select(
        "file_id", "sheet_no", "row_no",
        plate.alias("plate"),
        value.alias("equip_value"),
        manuf.alias("manuf_year"),
        model.alias("model_year"),
        F.coalesce(real_plate & (value > 0), F.lit(False)).alias("value_ok"),
        (real_plate & (manuf.isNotNull() | model.isNotNull())).alias("years_ok"),
    )


def registry_lookup(conformed: DataFrame) -> DataFrame:
    """Per plate: largest value and largest year of each kind over all sources.

    One partial aggregation by plate computes values and years together;
    file order cannot change a maximum.  Columns: plate, equip_value,
    manuf_year, model_year, has_value, has_years.
    """
    rows = registry_rows(conformed)
    return (
        rows.filter(F.col("value_ok") | F.col("years_ok"))
        .groupBy("plate")
        .agg(
            F.max(F.when(F.col("value_ok"), F.col("equip_value"))).alias("equip_value"),
            F.max(F.when(F.col("years_ok"), F.col("manuf_year"))).alias("manuf_year"),
            F.max(F.when(F.col("years_ok"), F.col("model_year"))).alias("model_year"),
            F.max(F.col("value_ok")).alias("has_value"),
            F.max(F.col("years_ok")).alias("has_years"),
        )
    )


def registry_values(lookup: DataFrame) -> DataFrame:
    return lookup.filter("has_value").select("plate", "equip_value")


def registry_years(lookup: DataFrame) -> DataFrame:
    return lookup.filter("has_years").select("plate", "manuf_year", "model_year")


def registry_value_conflicts(conformed: DataFrame) -> DataFrame:
    """Plates whose counted registry values disagree, with their spread."""
    rows = registry_rows(conformed).filter("value_ok")
    return (
        rows.groupBy("plate")
        .agg(
            F.count_distinct("file_id").alias("n_files"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("equip_value").alias("min_value"),
            F.max("equip_value").alias("max_value"),
        )
        .filter(F.col("min_value") != F.col("max_value"))
    )


def registry_source_status(discovered: DataFrame, sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Whether each discovered file and sheet was used, or why it was skipped."""
    from fleetcost.sources.registry import resolve_sheet_columns

    files = discovered.select("file_id", "path")
    sheet_rows = resolve_sheet_columns(sheets.join(files, "file_id", "left_semi"))
    status = (
        F.when(F.col("headers").isNull(), F.lit("unreadable"))
        .when(F.col("plate_idx").isNull(), F.lit("no_plate"))
        .when(F.col("value_idx").isNull() & F.col("manuf_idx").isNull() & F.col("model_idx").isNull(),
              F.lit("no_data"))
        .otherwise(F.lit("used"))
    )
    counts = cells.groupBy("file_id", "sheet_no").agg(F.count(F.lit(1)).alias("cells_n"))
    per_sheet = (
        sheet_rows.select("file_id", "sheet_no", status.alias("status"))
        .join(counts, ["file_id", "sheet_no"], "left")
        .join(files, "file_id")
        .select(
            "file_id", "sheet_no", "path", "status",
            F.when(F.col("status") == "used", F.coalesce("cells_n", F.lit(0))).otherwise(F.lit(0))
            .cast("bigint").alias("n_rows"),
        )
    )
    per_file = (
        files.join(
            per_sheet.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_sheets"), F.sum("n_rows").alias("n_rows")),
            "file_id", "left",
        )
        .select(
            "file_id", F.lit(None).cast("int").alias("sheet_no"), "path",
            F.when(F.coalesce("n_sheets", F.lit(0)) == 0, F.lit("unreadable")).otherwise(F.lit("read")).alias("status"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )
    return per_file.unionByName(per_sheet)


# --------------------------------------------------------------------------
# Monthly facts
# --------------------------------------------------------------------------

def rollup_lines(clean: DataFrame) -> DataFrame:
    """Per (month, plate), null months included: the aggregates the facts need.

    The labels and both years of the group's first line (by ``row_seq``)
    come from one ``min_by`` over a struct; only fund and the years need a
    "first non-null" of their own.
    """
    first_line = F.min_by(
        F.struct("equip_type", "brand", "model", "entry_type", "manuf_year", "model_year"), F.col("row_seq"))
    agg = clean.groupBy("month", "plate").agg(
        F.sum("amount").alias("current_payment"),
        F.max("equip_value").alias("max_value"),
        F.min("equip_value").alias("min_value"),
        first_line.alias("_first"),
        first_by_row("fund").alias("fund"),
        first_by_row("manuf_year").alias("manuf_first_known"),
        first_by_row("model_year").alias("model_first_known"),
    )
    return agg.select(
        "month", "plate", "current_payment", "max_value", "min_value",
        F.col("_first.equip_type").alias("equip_type"), F.col("_first.brand").alias("brand"),
        F.col("_first.model").alias("model"), F.col("_first.entry_type").alias("entry_type"), "fund",
        F.col("_first.manuf_year").alias("manuf_first"), "manuf_first_known",
        F.col("_first.model_year").alias("model_first"), "model_first_known",
    )


def _filled_year(first: str, first_known: str, registry: str) -> Column:
    r = F.col(registry)
    return F.when(r.isNotNull(), F.when(F.col(first) > 0, F.col(first)).otherwise(r)).otherwise(F.col(first_known))


def enrich_groups(groups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Apply the plate-wide value backfill and the registry fill to rolled-up groups.

    Adds ``plate_max``, ``reg_value`` and the filled ``equip_value``,
    ``manuf_year`` and ``model_year``.
    """
    plate_max = F.max("max_value").over(Window.partitionBy("plate"))
    reg = lookup.select(
        "plate",
        F.col("equip_value").alias("reg_value"),
        F.col("manuf_year").alias("reg_manuf"),
        F.col("model_year").alias("reg_model"),
    )
    g = groups.withColumn("plate_max", plate_max).join(reg, "plate", "left")
    value = (
        F.when(F.col("plate_max") > 0,
               F.when(F.col("min_value") <= 0, F.col("plate_max")).otherwise(F.col("max_value")))
        .when(F.col("reg_value").isNotNull(), F.col("reg_value"))
        .otherwise(F.col("max_value"))
    )
    return g.withColumns({
        "equip_value": value,
        "manuf_year": _filled_year("manuf_first", "manuf_first_known", "reg_manuf"),
        "model_year": _filled_year("model_first", "model_first_known", "reg_model"),
    })


def with_age(facts: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    base = base_year("model_year", "manuf_year")
    return facts.withColumn("fleet_year_base", base).withColumn(
        "age", vehicle_age("fleet_year_base", as_of_year)
    ).withColumn("age_bucket", age_bucket("age"))


def build_facts(clean: DataFrame, lookup: DataFrame, as_of_year: int = AS_OF_YEAR,
                keep_base_year: bool = False) -> DataFrame:
    """Monthly facts from clean lines and the registry lookup.

    Lines without a month feed the plate's value backfill and are then
    dropped.  Months are compared as exact text.
    """
    enriched = enrich_groups(rollup_lines(clean), lookup).filter(F.col("month").isNotNull())
    facts = with_age(enriched, as_of_year)
    cols = FACT_COLUMNS + (["fleet_year_base"] if keep_base_year else [])
    return facts.select(*cols)


def value_source_audit(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Where each fact's value came from: its own lines, the plate's other lines,
    the registries, or nowhere."""
    g = enrich_groups(rollup_lines(clean), lookup).filter(F.col("month").isNotNull())
    source = (
        F.when(F.col("max_value") > 0, F.lit("line"))
        .when(F.col("plate_max") > 0, F.lit("ledger"))
        .when(F.col("reg_value").isNotNull(), F.lit("registry"))
        .otherwise(F.lit("none"))
    )
    return g.select("month", "plate", source.alias("value_source"), "equip_value")

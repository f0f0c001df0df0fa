"""Named jobs of the fleet report, each a function of ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the input tables as
``<name>.parquet``.  Every job returns a lazy DataFrame; jobs whose purpose
is to write something (quarantine, export, stored tables) write it below
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.functions.ages import base_year
from fleetcost.functions.months import billing_year, month_key, recovered_month
from fleetcost.functions.text import brand_model, normalize_equipment_type, normalize_plate, parse_brl
from fleetcost.operators import cleaning, corrections, enrichment, filters, outliers, periods, reports, tariffs, vehicles
from fleetcost.operators.imputation import impute_values
from fleetcost.operators.facts_store import FactsStore
from fleetcost.operators.incremental import LookupStore
from fleetcost.operators.registry_history import source_history
from fleetcost.operators.report_run import write_reports
from fleetcost.operators.approx import approx_distinct_plates, approx_fleet_kpis, approx_quartiles
from fleetcost.operators.outlier_report import outlier_report as build_outlier_report
from fleetcost.plans.fleet import FACET_FIELDS, FILTER_FIELDS, Fleet
from fleetcost.session import checkpointed, new_work_dir
from fleetcost.sources import csv_files, ledger_headers, tables
from fleetcost.sources.registry import conform_registry


# ---------------------------------------------------------------------------
# Load path: ledger lines, registries, facts
# ---------------------------------------------------------------------------

def ledger_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned ledger lines, one per row_seq."""
    return Fleet(spark, tables_dir).clean


def ledger_backfill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's value, filled from the plate's largest value in the ledger."""
    return cleaning.backfill_line_values(Fleet(spark, tables_dir).clean)


def ledger_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines with problems and their reason codes, written to a quarantine table."""
    flagged = cleaning.validate_ledger(tables.ledger_entries(spark, tables_dir))
    path = new_work_dir(spark, "ledger-quarantine")
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def registry_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry workbooks of the shared folder, found by the fixed file patterns."""
    return Fleet(spark, tables_dir).discovered.select("file_id", "path")


def registry_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate, value and year cell texts of every registry row, by header aliases."""
    return Fleet(spark, tables_dir).conformed


def registry_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest positive registry value per plate."""
    return enrichment.registry_values(Fleet(spark, tables_dir).lookup)


def registry_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest manufacture and model year per plate over registry rows."""
    return enrichment.registry_years(Fleet(spark, tables_dir).lookup)


def registry_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plate registry lookup of value and years, written as a table keyed by plate."""
    lookup = Fleet(spark, tables_dir).lookup.select("plate", "equip_value", "manuf_year", "model_year")
    path = new_work_dir(spark, "registry-lookup")
    lookup.write.parquet(path)
    return spark.read.parquet(path)


def registry_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each discovered registry file and sheet was used, or why not."""
    fleet = Fleet(spark, tables_dir)
    return enrichment.registry_source_status(fleet.discovered, fleet.sheets, fleet.cells)


def registry_value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates whose registry sources disagree on the value."""
    return enrichment.registry_value_conflicts(Fleet(spark, tables_dir).conformed)


def registry_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed plates missing from the registries, and registered plates never billed."""
    fleet = Fleet(spark, tables_dir)
    billed = fleet.facts.groupBy("plate").agg(F.count(F.lit(1)).alias("n_facts"))
    registered = fleet.lookup.select("plate", F.lit(True).alias("registered"))
    both = billed.join(registered, "plate", "full")
    return both.filter(F.col("n_facts").isNull() | F.col("registered").isNull()).select(
        "plate",
        F.when(F.col("registered").isNull(), F.lit("ledger_only")).otherwise(F.lit("registry_only")).alias("side"),
        F.coalesce("n_facts", F.lit(0)).cast("bigint").alias("n_months"),
    )


def ledger_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly facts per (month, plate), written as a table and read back."""
    path = new_work_dir(spark, "ledger-facts")
    Fleet(spark, tables_dir).facts.write.parquet(path)
    return spark.read.parquet(path)


def value_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each fact's equipment value came from."""
    fleet = Fleet(spark, tables_dir)
    return enrichment.value_source_audit(fleet.clean, fleet.lookup)


def month_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing months of the facts in calendar order."""
    return reports.month_order(Fleet(spark, tables_dir).facts)


# ---------------------------------------------------------------------------
# Column functions over the stored texts
# ---------------------------------------------------------------------------

def plate_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.ledger_entries(spark, tables_dir).select(F.col("plate").alias("plate_text")).distinct()
    return raw.select("plate_text", normalize_plate("plate_text").alias("normalized"))


def equipment_type_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.ledger_entries(spark, tables_dir).select(F.col("equip_type").alias("equip_type_text")).distinct()
    return raw.select("equip_type_text", normalize_equipment_type("equip_type_text").alias("normalized"))


def month_sort_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = (
        tables.ledger_entries(spark, tables_dir).select("month_label")
        .unionByName(tables.invoice_inputs(spark, tables_dir).select("month_label"))
        .filter(F.col("month_label").isNotNull()).distinct()
    )
    key = month_key("month_label")
    return labels.select("month_label", key["year"].alias("year"), key["month_no"].alias("month_no"))


def billing_year_of_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = tables.ledger_entries(spark, tables_dir).select("month_label") \
        .filter(F.col("month_label").isNotNull()).distinct()
    return labels.select("month_label", billing_year("month_label").alias("year"))


def brand_model_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = Fleet(spark, tables_dir).facts.select("brand", "model").distinct()
    return pairs.select("brand", "model", brand_model("brand", "model").alias("brand_model"))


def brl_number_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    tiers = tables.tariff_tiers(spark, tables_dir)
    texts = (
        tiers.select(F.col("start_text").alias("text"))
        .unionByName(tiers.select(F.col("end_text").alias("text")))
        .unionByName(tiers.select(F.col("monthly_text").alias("text")))
        .unionByName(tables.ledger_entries(spark, tables_dir).select(F.col("equip_value").alias("text")))
        .filter(F.col("text").isNotNull()).distinct()
    )
    return texts.select("text", parse_brl("text").alias("value"))


# ---------------------------------------------------------------------------
# Reprice path
# ---------------------------------------------------------------------------

def tariff_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tariff tier parsed and checked, with the rank of the valid ones."""
    return tariffs.validate_tariff(tables.tariff_tiers(spark, tables_dir))


def tier_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact's tier and fee under every tariff with a valid tier."""
    fleet = Fleet(spark, tables_dir)
    assigned = tariffs.assign_tiers(fleet.facts, fleet.validated_tariffs)
    return assigned.select("tariff_id", "month", "plate", "equip_value", "tier", "fee")


def reprice_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts repriced under the standing tariff after the default filters."""
    return Fleet(spark, tables_dir).priced


def tier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly charges per tier and what they would raise under the standing tariff."""
    return reports.tier_totals(Fleet(spark, tables_dir).priced)


def monthly_tier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_tier_totals(Fleet(spark, tables_dir).priced)


def tier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_share(reports.tier_totals(Fleet(spark, tables_dir).priced))


def tariff_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue under every valid tariff against current payments."""
    fleet = Fleet(spark, tables_dir)
    kept = fleet.priced.select(*enrichment.FACT_COLUMNS)
    assigned = tariffs.assign_tiers(kept, fleet.validated_tariffs)
    agg = assigned.groupBy("tariff_id").agg(
        *reports.revenue_aggs(),
        F.count_if(F.col("tier") == tariffs.NO_VALUE_TIER).alias("n_unvalued"),
        F.count_if(F.col("tier") == tariffs.OUTSIDE_TIER).alias("n_outside"),
    )
    # A valid tariff is listed even if the filter keeps no fact.
    listed = fleet.parsed_tariffs.filter("valid").select("tariff_id").distinct()
    agg = listed.join(agg, "tariff_id", "left").withColumns({
        c: F.coalesce(c, F.lit(0).cast(t)) for c, t in agg.dtypes if c != "tariff_id"
    })
    return agg.select(
        "tariff_id", "n_rows", "current_total", "simulated_total",
        (F.col("simulated_total") - F.col("current_total")).alias("difference"),
        reports.pct_change(F.col("current_total"), F.col("simulated_total")).alias("pct_change"),
        "n_unvalued", "n_outside",
    )


def revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return reports.revenue_summary(fleet.base, Fleet.default_filter())


def monthly_revenue_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_impact(Fleet(spark, tables_dir).priced, ["month"])


def fund_revenue_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_impact(Fleet(spark, tables_dir).priced, ["fund"])


def detail_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).priced.select(
        "month", "plate", "equip_type", "brand", "model", "equip_value", "current_payment",
        "tier", "fee", "difference")


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.facet_values(Fleet(spark, tables_dir).base, FACET_FIELDS)


def _filter_base(spark: SparkSession, tables_dir: str):
    fleet = Fleet(spark, tables_dir)
    saved = filters.load_filters(tables.report_filters(spark, tables_dir))
    return fleet, saved


def _per_operator(spark: SparkSession, tables_dir: str, operator: str) -> DataFrame:
    fleet, saved = _filter_base(spark, tables_dir)
    chosen = [f for f in saved if f.operator == operator]
    return filters.rows_per_filter(fleet.base, chosen, FILTER_FIELDS, ["month", "plate"])


def filter_in_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_operator(spark, tables_dir, "in")


def filter_not_in_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_operator(spark, tables_dir, "not in")


def filter_contains_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_operator(spark, tables_dir, "contains")


def apply_filter_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet, saved = _filter_base(spark, tables_dir)
    return filters.rows_per_set(fleet.base, saved, FILTER_FIELDS, ["month", "plate"])


def filter_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue impact of each saved filter set; sets keeping nothing give zeros."""
    fleet, saved = _filter_base(spark, tables_dir)
    kept = filters.rows_per_set(fleet.base, saved, FILTER_FIELDS, ["plate", "current_payment", "fee"])
    agg = kept.groupBy("filter_set").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("plate").alias("plates"),
        F.sum("current_payment").alias("current_total"), F.sum("fee").alias("simulated_total"))
    sets = tables.report_filters(spark, tables_dir).select("filter_set").distinct()
    zero = F.lit(0).cast("decimal(38,6)")
    out = sets.join(agg, "filter_set", "left").select(
        "filter_set",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("plates", F.lit(0)).cast("bigint").alias("plates"),
        F.coalesce("current_total", zero).alias("current_total"),
        F.coalesce("simulated_total", zero).alias("simulated_total"),
    )
    return out.select(
        "filter_set", "n_rows", "plates", "current_total", "simulated_total",
        (F.col("simulated_total") - F.col("current_total")).alias("difference"),
        reports.pct_change(F.col("current_total"), F.col("simulated_total")).alias("pct_change"),
    )


# ---------------------------------------------------------------------------
# Analyse path
# ---------------------------------------------------------------------------

def fund_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fund_composition(Fleet(spark, tables_dir).priced)


def report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_labels(reports.fund_composition(Fleet(spark, tables_dir).priced))


def model_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return reports.model_drilldown(fleet.priced, fleet.tier_order)


def model_drilldown_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.model_drilldown_monthly(Fleet(spark, tables_dir).priced)


def drilldown_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return reports.drilldown_options(fleet.priced, fleet.tier_order)


def vehicle_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicle_profile(Fleet(spark, tables_dir).priced)


def age_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_kpis(Fleet(spark, tables_dir).base, Fleet.default_filter())


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_distribution(reports.vehicle_profile(Fleet(spark, tables_dir).priced))


def entry_type_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.entry_type_spend(Fleet(spark, tables_dir).priced)


def entry_type_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.entry_type_top3(reports.entry_type_spend(Fleet(spark, tables_dir).priced))


def monthly_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return reports.monthly_invoices(fleet.facts, tables.invoice_inputs(spark, tables_dir))


def invoice_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_amounts(tables.invoice_inputs(spark, tables_dir))


def fact_payment_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Fleet(spark, tables_dir).priced.select("month", "plate", "current_payment")
    return outliers.iqr_outliers(checkpointed(rows), "current_payment")


def fact_payment_outliers_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = checkpointed(Fleet(spark, tables_dir).priced.select("month", "tier", "plate", "current_payment"))
    return outliers.iqr_outliers(rows, "current_payment", ["month", "tier"], min_group_size=4)


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return build_outlier_report(fleet.priced_checkpoint, fleet.tier_order)


def approx_payment_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quartiles(Fleet(spark, tables_dir).priced, ["month", "tier"], "current_payment")


def approx_fleet_kpis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_fleet_kpis(Fleet(spark, tables_dir).base, Fleet.default_filter())


def approx_monthly_distinct_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_plates(Fleet(spark, tables_dir).priced, ["month"])



# ---------------------------------------------------------------------------
# Export and incremental stores
# ---------------------------------------------------------------------------

# Delivery time that splits the ledger into a stored part and a merged part.
FACTS_MERGE_CUT = "2025-07-01 00:00:00"
# Modification time that splits the registries into a built part and a refresh.
LOOKUP_REFRESH_CUT = "2025-01-01 00:00:00"


def priced_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repriced facts written as the report's CSV export, read back from the files."""
    fleet = Fleet(spark, tables_dir)
    priced = fleet.priced.withColumns({
        "fleet_year_base": base_year("model_year", "manuf_year"),
        "brand_model": brand_model("brand", "model"),
    })
    path = new_work_dir(spark, "priced-export")
    csv_files.export_priced_csv(priced, path)
    return csv_files.read_priced_csv(spark, path)


def facts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the facts of lines delivered before the cut, then merge the later deliveries (twice,
    the second time as a no-op); the stored table ends equal to a full rebuild."""
    fleet = Fleet(spark, tables_dir)
    store = FactsStore(spark, new_work_dir(spark, "facts-store"), fleet.lookup)
    cut = F.to_timestamp(F.lit(FACTS_MERGE_CUT))
    store.build(fleet.raw_ledger.filter(F.col("loaded_at") < cut))
    late = fleet.raw_ledger.filter(F.col("loaded_at") >= cut)
    store.merge(late)
    store.merge(late)
    return store.facts()


def registry_lookup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the registry lookup from workbooks modified before the cut, then refresh it with
    the new and changed ones (twice, the second time as a no-op)."""
    fleet = Fleet(spark, tables_dir)
    listing = fleet.files.join(fleet.discovered.select("file_id"), "file_id", "left_semi")
    cut = F.to_timestamp(F.lit(LOOKUP_REFRESH_CUT))
    store = LookupStore(spark, new_work_dir(spark, "lookup-store"))
    early = listing.filter(F.col("modified_at") < cut)
    store.build(early, conform_registry(early, fleet.sheets, fleet.cells))
    for _ in range(2):
        changed = store.changed_files(listing)
        store.refresh(changed, conform_registry(changed, fleet.sheets, fleet.cells))  # only these files' cells
    return store.lookup()


def registry_source_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry file and plate, the lookup values and years that the file changed when its month was taken in."""
    fleet = Fleet(spark, tables_dir)
    return source_history(checkpointed(LookupStore.contributions(fleet.conformed)), fleet.files)


# ---------------------------------------------------------------------------
# Estimates and the full report run
# ---------------------------------------------------------------------------

def equip_value_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated market values for plates without one, learned from the valued fleet."""
    return impute_values(Fleet(spark, tables_dir).facts)


def analysis_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every analysis report of the repriced facts; returns one row per written table."""
    fleet = Fleet(spark, tables_dir)
    base = checkpointed(fleet.base)
    return write_reports(spark, base.filter(Fleet.default_filter()), base, fleet.tier_order,
                         new_work_dir(spark, "analysis-reports"))


def ledger_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of workbooks delivered under their own headers; unusable workbooks are stored with the reason."""
    sheets = tables.ledger_sheets(spark, tables_dir)
    ledger_headers.ledger_problems(sheets).write.parquet(new_work_dir(spark, "ledger-problems"))
    return ledger_headers.conform_ledger(sheets, tables.ledger_cells(spark, tables_dir))


# ---------------------------------------------------------------------------
# Corrections, checks and tariff design
# ---------------------------------------------------------------------------

def billing_month_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing month of every ledger line, read from its date or a loosely typed label."""
    return corrections.recover_months(tables.ledger_entries(spark, tables_dir))


def plate_typo_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed plates unknown to the registries, with the registered plates one typing error away."""
    fleet = Fleet(spark, tables_dir)
    return corrections.plate_typo_matches(checkpointed(fleet.facts.select("plate", "current_payment")),
                                          checkpointed(fleet.lookup.select("plate")))


def value_typo_repricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate-months whose value rests on a mistyped ledger value, with tier and fee before and after the correction."""
    fleet = Fleet(spark, tables_dir)
    clean = checkpointed(fleet.clean)
    fixed_lines = corrections.without_value_typos(clean, enrichment.is_vehicle_plate("plate"))
    now, fixed = (fleet.price(enrichment.build_facts(lines, fleet.lookup, fleet.as_of_year)).select(
        "month", "plate", "equip_value", "tier", "fee") for lines in (clean, fixed_lines))
    fixed = fixed.withColumnsRenamed({"equip_value": "fixed_value", "tier": "fixed_tier", "fee": "fixed_fee"})
    return now.join(fixed, ["month", "plate"]).where("not equip_value <=> fixed_value")


def charge_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each billing month's cost grows while late charges arrive."""
    raw = tables.ledger_entries(spark, tables_dir)
    cols = cleaning.clean_columns()
    lines = cleaning.spread_by_row(raw).select("row_seq", cols["month"].alias("month"), cols["amount"].alias("amount"), "loaded_at")
    return reports.charge_development(cleaning.drop_resent_copies(lines))


def detail_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table's money columns as printed texts."""
    columns = {"value": "equip_value", "payment": "current_payment", "fee": "fee", "difference": "difference"}
    return Fleet(spark, tables_dir).priced.select(
        "month", "plate", *[reports.money_label(c).alias(f"{name}_label") for name, c in columns.items()])


def fleet_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and top entry types of each age bucket, youngest first."""
    priced = Fleet(spark, tables_dir).priced_checkpoint
    return reports.fleet_age_report(reports.age_distribution(reports.vehicle_profile(priced)),
                                    reports.entry_type_top3(reports.entry_type_spend(priced)))


def invoice_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly invoice inputs against what the ledger bills."""
    return reports.invoice_reconciliation(Fleet(spark, tables_dir).facts, tables.invoice_inputs(spark, tables_dir))


def tariff_break_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tariff, the factor on all fees that makes simulated revenue equal current revenue."""
    return tariff_comparison(spark, tables_dir).select(
        "tariff_id", "current_total", "simulated_total",
        F.when(F.col("simulated_total") != 0, F.col("current_total").cast("double") / F.col("simulated_total").cast("double")).alias("fee_scale"))


def tariff_design(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-tier tariff that follows today's payments most closely."""
    return tariffs.design_two_tiers(Fleet(spark, tables_dir).priced)


def report_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's headline figures as printed texts."""
    base = checkpointed(Fleet(spark, tables_dir).base)
    return reports.headline_labels(reports.revenue_summary(base, Fleet.default_filter()), reports.age_kpis(base, Fleet.default_filter()))


def ledger_month_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate-months that appear, vanish or change once every line counts in its recovered month; the corrected facts are stored beside."""
    fleet = Fleet(spark, tables_dir)
    month = F.coalesce(recovered_month("month_date", "month_label")["month"], "month_label")
    lookup, path = checkpointed(fleet.lookup), new_work_dir(spark, "corrected-facts")
    lines = checkpointed(cleaning.clean_ledger(fleet.raw_ledger, recovered=month))
    corrected = lines.withColumn("month", F.col("recovered"))
    enrichment.build_facts(corrected, lookup, fleet.as_of_year).write.parquet(path)
    standing = enrichment.build_facts(lines, lookup, fleet.as_of_year)
    return corrections.facts_changes(standing, spark.read.parquet(path), ["month", "plate"])


# ---------------------------------------------------------------------------
# Vehicles over time
# ---------------------------------------------------------------------------

def unified_vehicle_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per vehicle, agreed from all ledger lines and registries, written as a table keyed by plate."""
    fleet, path = Fleet(spark, tables_dir), new_work_dir(spark, "vehicle-base")
    vehicles.vehicle_base(checkpointed(fleet.clean), fleet.lookup).write.parquet(path)
    return spark.read.parquet(path)


def fleet_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that join, leave and return to the billing, month by month."""
    return vehicles.movements(Fleet(spark, tables_dir).clean)


def vehicle_year_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly charges of each vehicle."""
    return vehicles.year_statement(tables.ledger_entries(spark, tables_dir))


def fleet_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles of every period of months, answered from one stored summary for each month."""
    path = new_work_dir(spark, "month-summaries")
    periods.month_summaries(Fleet(spark, tables_dir).facts).write.parquet(path)
    return periods.period_counts(spark.read.parquet(path))

"""Write every analysis report of a priced-facts table in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.operators import reports
from fleetcost.operators.outlier_report import outlier_report


def report_tables(priced: DataFrame, base: DataFrame, order: list[str]) -> dict[str, DataFrame]:
    """Every report of the analysis path, by table name.

    ``base`` are all priced facts and ``priced`` those that the default filters
    keep.  Both should be materialised, since all reports read them.
    """
    totals = reports.tier_totals(priced)
    composition = reports.fund_composition(priced)
    profile = reports.vehicle_profile(priced)
    spend = reports.entry_type_spend(priced)
    return {
        "revenue_summary": reports.revenue_summary(base, F.col("year").isNotNull()),
        "monthly_revenue_impact": reports.revenue_impact(priced, ["month"]),
        "fund_revenue_impact": reports.revenue_impact(priced, ["fund"]),
        "tier_totals": totals,
        "tier_share": reports.tier_share(totals),
        "monthly_tier_totals": reports.monthly_tier_totals(priced),
        "fund_composition": composition,
        "report_labels": reports.report_labels(composition),
        "model_drilldown": reports.model_drilldown(priced, order),
        "model_drilldown_monthly": reports.model_drilldown_monthly(priced),
        "drilldown_options": reports.drilldown_options(priced, order),
        "vehicle_profile": profile,
        "age_kpis": reports.age_kpis(base, F.col("year").isNotNull()),
        "age_distribution": reports.age_distribution(profile),
        "entry_type_spend": spend,
        "entry_type_top3": reports.entry_type_top3(spend),
        "fleet_age_report": reports.fleet_age_report(reports.age_distribution(profile), reports.entry_type_top3(spend)),
        "outlier_report": outlier_report(priced, order),
    }


def write_reports(spark: SparkSession, priced: DataFrame, base: DataFrame, order: list[str],
                  out_dir: str) -> DataFrame:
    """Write each report as Parquet under ``out_dir``; one row per table with its row count."""
    written = []
    for name, table in report_tables(priced, base, order).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        table.write.mode("errorifexists").parquet(path)
        written.append((name, path))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows")
             for name, path in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

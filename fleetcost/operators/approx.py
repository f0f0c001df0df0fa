"""Approximate quartiles and distinct counts for fleets too large for exact ones.

Both rely on mergeable sketches (Greenwald-Khanna quantiles, HyperLogLog++
distinct counts), so each group's state has a fixed size no matter how
many rows it sees, and partial aggregation merges sketches map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of distinct counts.  0.5 % puts a 2 % error
# bound four standard errors out, with 2^16 registers (about 48 KiB) per
# group buffer; counts below a few tens of thousands are near exact.
DISTINCT_RSD = 0.005


def approx_quartiles(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: exact ``n_rows`` and sketch ``q1``, ``median``, ``q3`` (values of the group)."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        *keys, "n_rows",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def approx_distinct_plates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: exact rows and estimated distinct plates, never above the rows."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("plate", DISTINCT_RSD).alias("_est"),
    )
    return agg.select(*keys, "n_rows", F.least("_est", "n_rows").alias("plates"))


def approx_fleet_kpis(base: DataFrame, kept: Column) -> DataFrame:
    """Estimated distinct plates after and before the filter, and exact kept rows."""
    k = F.coalesce(kept, F.lit(False))
    return base.agg(
        F.approx_count_distinct(F.when(k, F.col("plate")), DISTINCT_RSD).alias("plates"),
        F.approx_count_distinct("plate", DISTINCT_RSD).alias("plates_base"),
        F.count_if(k).alias("n_rows"),
    )

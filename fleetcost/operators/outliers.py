"""Interquartile-range outlier checks with exact, distributed quartiles.

Exact quartiles with linear interpolation need the values at ranks
``floor(p * (n - 1))`` and the next one.  Collecting a group's values into
one buffer (as ``percentile`` does) breaks down when a single group holds
a large share of the table.  So equal values are counted first, and running
totals of the counts, taken over ranges of values, give the ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.operators.ranking import running_totals

QUARTILES = (0.25, 0.75)
IQR_MULTIPLIER = 1.5


def _keyed(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, keys
    return df.withColumn("_all", F.lit(0)), ["_all"]


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   broadcast: bool = False) -> DataFrame:
    """Join on ``keys`` where null equals null; the right side's keys are dropped."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    side = F.broadcast(renamed) if broadcast else renamed
    return left.join(side, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...] = QUARTILES,
                    bounded_groups: bool = False) -> DataFrame:
    """Per group: ``n`` and ``q0, q1, ...`` for ``probs``, linearly interpolated.

    Null and NaN values are dropped first.  Null keys form a group.

    ``bounded_groups`` declares that every group is small by construction
    (an aggregated report with one row per tier and month, say); the
    quartiles are then taken in one exact ``percentile`` aggregate.
    """
    base, gkeys = _keyed(df, keys)
    x = base.select(*gkeys, F.col(value).cast("double").alias("_x")) \
        .filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    if bounded_groups:
        agg = x.groupBy(*gkeys).agg(F.count(F.lit(1)).alias("n"), F.percentile("_x", list(probs)).alias("_q"))
        out = agg.select(*gkeys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
        return out if keys else out.drop("_all")

    values = x.groupBy(*gkeys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(values, gkeys, [F.col("_x")], {"_upto": F.col("_c")})
    sizes = ranked.groupBy(*gkeys).agg(F.max("_upto").alias("n"))
    ranked = join_null_safe(ranked, sizes, gkeys)

    def at(rank: Column) -> Column:
        """The value at a rank from 0."""
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c")), F.col("_x")))

    position = [F.lit(p) * (F.col("n") - 1) for p in probs]
    picked = ranked.groupBy(*gkeys, "n").agg(*[c for i, pos in enumerate(position) for c in (
        at(F.floor(pos)).alias(f"_low{i}"), at(F.ceil(pos)).alias(f"_high{i}"))])
    out = picked.select(*gkeys, "n", *[
        (F.col(f"_low{i}") + (pos - F.floor(pos)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(f"q{i}")
        for i, pos in enumerate(position)
    ])
    return out if keys else out.drop("_all")


def iqr_fences(df: DataFrame, keys: list[str], value: str, k: float = IQR_MULTIPLIER,
               min_group_size: int = 0, bounded_groups: bool = False) -> DataFrame:
    """Per group: ``n, q1, q3, outlier_lower, outlier_upper``; small groups skipped."""
    q = exact_quantiles(df, keys, value, QUARTILES, bounded_groups=bounded_groups)
    q = q.filter(F.col("n") >= min_group_size) if min_group_size else q
    iqr = F.col("q1") - F.col("q0")
    return q.select(
        *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("q3"),
        (F.col("q0") - F.lit(k) * iqr).alias("outlier_lower"),
        (F.col("q1") + F.lit(k) * iqr).alias("outlier_upper"),
    )


def iqr_outliers(df: DataFrame, value: str, keys: list[str] | None = None, k: float = IQR_MULTIPLIER,
                 min_group_size: int = 0, bounded_groups: bool = False) -> DataFrame:
    """Rows strictly outside their group's fences, with both fences.

    A missing value column gives no rows; non-numeric values never flag.
    """
    asked, keys = keys, [c for c in (keys or []) if c in df.columns]
    if asked and not keys:  # no such group column: one check over all rows, whatever their number
        min_group_size = 0
    if value not in df.columns:
        return df.withColumns({"outlier_lower": F.lit(None).cast("double"),
                               "outlier_upper": F.lit(None).cast("double")}).limit(0)
    fences = iqr_fences(df, keys, value, k, min_group_size, bounded_groups).drop("n", "q1", "q3")
    x = F.col(value).cast("double")
    if keys:
        joined = join_null_safe(df, fences, keys, broadcast=bounded_groups)
    else:
        # one fence row: broadcast it on a constant key
        one = F.broadcast(fences.withColumn("_all", F.lit(0)))
        joined = df.withColumn("_all", F.lit(0)).join(one, "_all").drop("_all")
    return joined.filter((x < F.col("outlier_lower")) | (x > F.col("outlier_upper")))

"""Distinct vehicles over any period of months, from one stored summary for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.operators.vehicles import calendar_month

# 2^16 registers: a standard error of 0.4 %, and next to none for small counts.
SKETCH_BITS = 16
COUNTS = {"plates": "plate_sketch", "plates_with_age": "aged_sketch"}


def month_summaries(facts: DataFrame) -> DataFrame:
    """Per calendar month: number of rows, and sketches of its plates and of those with a known age."""
    rows = facts.select(calendar_month("month").alias("month"), "plate", F.when(F.col("age").isNotNull(), F.col("plate")).alias("aged"))
    return rows.where("month is not null").groupBy("month").agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("plate", SKETCH_BITS).alias("plate_sketch"), F.hll_sketch_agg("aged", SKETCH_BITS).alias("aged_sketch"))


def period_counts(summaries: DataFrame) -> DataFrame:
    """Rows and estimated distinct plates of every period from one month to another, both included.

    The sketches of a period are those of the period a month shorter, united with its last month's.
    """
    firsts = F.collect_list("month").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))  # a row for each month
    upto = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summaries.withColumn("firsts", firsts).withColumn("first_month", F.explode("firsts")).select(
        "first_month", F.col("month").alias("last_month"), F.sum("n_rows").over(upto).alias("n_rows"),
        *(F.hll_sketch_estimate(F.hll_union_agg(sketch).over(upto)).alias(name) for name, sketch in COUNTS.items()))

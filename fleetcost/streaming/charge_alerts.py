"""Alerts for unusually high or low charges, raised while ledger lines stream in.

A charge is judged by the charges of its entry type that were delivered in earlier calendar months.  These
aren't kept: each batch leaves one mergeable quantile sketch for every entry type and month
of delivery, from which later batches take the quartiles.  Lines must arrive in the order of their
delivery months, as the ledger is loaded.

Alerts and sketches of a batch lie in a folder named by its number.  A batch that is run again after
a stop replaces its own folder, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.functions.text import is_numeric
from fleetcost.operators.cleaning import clean_columns
from fleetcost.streaming.ledger_stream import ledger_stream

# Values that a sketch holds before it estimates; its rank error is then about 0.2 %.
SKETCH_SIZE = 1600
FEWEST_CHARGES = 4
FENCE = 1.5

ALERTS = "row_seq long, entry_type string, amount decimal(38,6), outlier_lower double, outlier_upper double"
SKETCHES = "entry_type string, month string, charges long, sketch binary"


def charges(lines: DataFrame) -> DataFrame:
    """The readable charges among raw ledger lines, with their month of delivery."""
    columns = clean_columns()
    return lines.where(is_numeric("amount")).select(
        "row_seq", columns["entry_type"].alias("entry_type"), columns["amount"].alias("amount"), F.date_format("loaded_at", "yyyy-MM").alias("month"))


def month_sketches(new: DataFrame) -> DataFrame:
    return new.groupBy("entry_type", "month").agg(
        F.count("*").alias("charges"), F.kll_sketch_agg_double(F.col("amount").cast("double"), SKETCH_SIZE).alias("sketch"))


def judge(new: DataFrame, sketches: DataFrame) -> DataFrame:
    """The charges outside the fences of their entry type's earlier months."""
    asked = new.select("entry_type", F.col("month").alias("asked")).distinct()
    history = (sketches.join(asked, "entry_type").where("month < asked").groupBy("entry_type", F.col("asked").alias("month"))
               .agg(F.sum("charges").alias("charges"), F.kll_merge_agg_double("sketch").alias("sketch")).where(F.col("charges") >= FEWEST_CHARGES))
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.75)))
    fences = history.select("entry_type", "month", quartiles.alias("q")).select(
        "entry_type", "month", (F.col("q")[0] - FENCE * (F.col("q")[1] - F.col("q")[0])).alias("outlier_lower"),
        (F.col("q")[1] + FENCE * (F.col("q")[1] - F.col("q")[0])).alias("outlier_upper"))
    value = F.col("amount").cast("double")
    return new.join(fences, ["entry_type", "month"]).where((value < F.col("outlier_lower")) | (value > F.col("outlier_upper"))).select(
        "row_seq", "entry_type", "amount", "outlier_lower", "outlier_upper")


def run_alerts(spark: SparkSession, landing: str, path: str, checkpoint: str) -> None:
    """Judge everything that has landed since the last run, then stop; copies of a line count once."""
    def take_in(batch: DataFrame, batch_id: int) -> None:
        new = charges(batch).persist()
        month_sketches(new).write.mode("overwrite").parquet(f"{path}/sketches/batch={batch_id}")
        batches = [f"{path}/sketches/batch={i}" for i in range(batch_id + 1)]
        judge(new, spark.read.schema(SKETCHES).parquet(*batches)).write.mode("overwrite").parquet(f"{path}/alerts/batch={batch_id}")
        new.unpersist()

    (ledger_stream(spark, landing).dropDuplicates(["row_seq"]).writeStream.foreachBatch(take_in)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS).option("recursiveFileLookup", "true").parquet(f"{path}/alerts")

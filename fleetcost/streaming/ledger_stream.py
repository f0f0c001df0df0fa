"""Structured Streaming jobs over ledger lines as they are delivered.

Lines arrive as Parquet files in a landing folder.  Each job keeps its
progress in a checkpoint folder and runs with ``availableNow``: it takes
everything that has landed since the last run, then stops.  A stopped job
restarts from its checkpoint without losing or repeating a line.

Late lines (a month's lines keep arriving for up to a year) are never
dropped: none of these jobs uses a watermark to discard data.  The price is
state that grows with the number of distinct ``row_seq`` values in the
copy-removal step, which is why the RocksDB state store is recommended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.functions.text import MONEY, to_decimal
from fleetcost.operators.facts_store import FactsStore
from fleetcost.sources.tables import LEDGER_COLUMNS

LEDGER_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in ("row_seq", "file_id")
                  else T.TimestampType() if c == "loaded_at" else T.StringType())
    for c in LEDGER_COLUMNS
])


def ledger_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """Ledger lines landing as Parquet files, oldest files first."""
    return (
        spark.readStream.schema(LEDGER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def run_dedup(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> None:
    """Append each line once to the clean table at ``sink``; re-sent copies are dropped,
    whichever batch they come in.  The file sink commits exactly once per batch."""
    query = (
        ledger_stream(spark, landing).dropDuplicates(["row_seq"])
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()


def month_totals(lines: DataFrame) -> DataFrame:
    """Lines, cleaned amount and latest delivery per month label, copies counted once."""
    return (
        lines.dropDuplicates(["row_seq"])
        .filter(F.col("month_label").isNotNull())
        .groupBy("month_label")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.coalesce(to_decimal("amount"), F.lit(0).cast(MONEY))).alias("total_amount"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def run_month_totals(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> None:
    """Keep ``sink`` equal to the running totals; each batch rewrites the small result table."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    query = (
        month_totals(ledger_stream(spark, landing))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_facts(spark: SparkSession, landing: str, store: FactsStore, checkpoint: str) -> None:
    """Merge every batch of landed lines into the facts store.

    A replayed batch after a restart merges nothing new, because the store
    skips lines it already holds.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    query = (
        ledger_stream(spark, landing)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

"""Monthly facts kept current by merges, in generations that are never changed once written.

A merge adds one generation: the new ledger lines, and the facts of the plates they belong to, computed
anew from all lines of those plates.  Value backfill, first known labels and sums
span every line of a plate, whenever it arrived, so a merge equals a full rebuild.  Of each plate,
the facts of the latest generation count.

A generation counts once its line is in the log.  That line is one file, written last, so a
crash at any point leaves the earlier state, and the merge is simply run again.  Lines already
stored are passed over, so a second run changes nothing.  One job writes at a time.

Lines and facts lie in buckets by a hash of the plate, and a merge reads only its own plates' buckets.
After ``MOST_GENERATIONS`` merges the whole store is written as one generation, with as many
buckets as its size asks for.  Folders of older generations stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.functions.ages import AS_OF_YEAR
from fleetcost.operators import cleaning, enrichment
from fleetcost.session import checkpointed

ROWS_PER_BUCKET = 1_000_000
FEWEST_BUCKETS = 8
MOST_GENERATIONS = 20
# Tasks that share the lines of one bucket, in which one plate can have most lines.
TASKS_PER_BUCKET = 8

_MONEY = "decimal(38,6)"
_PLACE = "generation string, bucket int"
LINES = (f"row_seq long, file_id long, month string, plate string, amount {_MONEY}, equip_value {_MONEY}, equip_type string, brand string, "
         f"model string, manuf_year double, model_year double, entry_type string, fund string, {_PLACE}")
FACTS = (f"month string, plate string, current_payment {_MONEY}, equip_value {_MONEY}, equip_type string, brand string, model string, "
         f"manuf_year double, model_year double, entry_type string, fund string, age double, age_bucket string, {_PLACE}")
LOG = "number long, generation string, buckets int, whole boolean"


class FactsStore:
    """Clean ledger lines and the monthly facts built from them, below ``path``."""

    def __init__(self, spark: SparkSession, path: str, lookup: DataFrame, as_of_year: int = AS_OF_YEAR):
        self.spark, self.path, self.lookup, self.as_of_year = spark, path.rstrip("/"), lookup, as_of_year

    def _generations(self) -> list[T.Row]:
        """The log from the last whole generation on: at most ``MOST_GENERATIONS`` lines count."""
        log = self.spark.read.schema(LOG).parquet(f"{self.path}/log")
        start = log.where("whole").agg(F.max("number")).first()[0]
        return log.where(F.col("number") >= start).orderBy("number").collect()

    def _read(self, what: str, schema: str, generations: list[T.Row]) -> DataFrame:
        folder = f"{self.path}/{what}"
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/generation={g.generation}" for g in generations))

    def _write(self, lines: DataFrame, number: int, buckets: int, whole: bool, earlier: DataFrame | None = None) -> int:
        """Add a generation with ``lines``, copies left out, and the facts of their plates, for which ``earlier`` lines count too.

        Returns the number of lines; without any, only a ``whole`` generation counts.  Copies have the same plate and
        month and so meet in their bucket, where they are dropped by the shuffle that writing needs.  Lines of one fact lie
        in one file, so that they are summed up before they are shuffled again.
        """
        generation, bucket = f"{number:012d}-{uuid.uuid4().hex[:8]}", F.pmod(F.xxhash64("plate"), F.lit(buckets)).cast("int")
        shared = lines.withColumns({"bucket": bucket, "task": F.pmod(F.xxhash64("month"), F.lit(TASKS_PER_BUCKET))}).repartition("bucket", "task")
        self._save("lines", shared.distinct().drop("task"), generation)
        folder = f"{self.path}/lines"
        written = self.spark.read.schema(LINES).option("basePath", folder).parquet(f"{folder}/generation={generation}").select(*cleaning.CLEAN_COLUMNS)
        n_lines = written.count()
        if n_lines or whole:
            facts = enrichment.build_facts(written if earlier is None else earlier.unionByName(written), self.lookup, self.as_of_year)
            if earlier is not None:
                facts = facts.join(checkpointed(written.select("plate").distinct()), "plate", "left_semi")
            self._save("facts", facts.withColumn("bucket", bucket).repartition("bucket"), generation)
            self._publish(number, generation, buckets, whole)
        return n_lines

    def _save(self, what: str, rows: DataFrame, generation: str) -> None:
        rows.write.partitionBy("bucket").parquet(f"{self.path}/{what}/generation={generation}")

    def _publish(self, number: int, generation: str, buckets: int, whole: bool) -> None:
        self.spark.createDataFrame([(number, generation, buckets, whole)], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def build(self, raw: DataFrame) -> None:
        """Store ``raw`` ledger lines and their facts from scratch."""
        self._write(cleaning.clean_ledger(raw, dedupe=False), 0, max(FEWEST_BUCKETS, raw.count() // ROWS_PER_BUCKET), True)

    def create(self) -> None:
        """Start an empty store, for facts fed only by merges (a stream, say)."""
        clean = self.spark.createDataFrame([], LINES).drop("generation", "bucket")
        self._write(clean, 0, FEWEST_BUCKETS, True)

    def lines(self) -> DataFrame:
        return self._read("lines", LINES, self._generations()).select(*cleaning.CLEAN_COLUMNS)

    def facts(self) -> DataFrame:
        generations = self._generations()
        facts = self._read("facts", FACTS, generations)
        if len(generations) > 1:
            latest = facts.groupBy("bucket", "plate").agg(F.max("generation").alias("generation"))
            facts = facts.join(latest, ["bucket", "plate", "generation"], "left_semi")
        return facts.select(*enrichment.FACT_COLUMNS)

    def merge(self, raw: DataFrame) -> int:
        """Merge newly delivered raw lines; returns the number of new lines."""
        generations = self._generations()
        if len(generations) > MOST_GENERATIONS:
            self._compact(generations)
            generations = self._generations()
        buckets = generations[-1].buckets
        bucket: Column = F.pmod(F.xxhash64("plate"), F.lit(buckets)).cast("int")
        incoming = cleaning.clean_ledger(raw, dedupe=False)
        touched = [r[0] for r in incoming.select(bucket).distinct().collect()]  # no more than there are buckets
        stored = self._read("lines", LINES, generations).where(F.col("bucket").isin(touched)).select(*cleaning.CLEAN_COLUMNS)
        # Only numbers of lines are compared; those sent again are few, so that whole lines needn't be shuffled to leave them out.
        again = checkpointed(stored.select("row_seq").join(incoming.select("row_seq"), "row_seq", "left_semi"))
        return self._write(incoming.join(again, "row_seq", "left_anti"), generations[-1].number + 1, buckets, False, stored)

    def _compact(self, generations: list[T.Row]) -> None:
        lines = self.lines()
        self._write(lines, generations[-1].number + 1, max(FEWEST_BUCKETS, lines.count() // ROWS_PER_BUCKET), True)

"""The stored registry lookup, kept current by refreshes instead of rebuilds.

A refresh takes in the new and changed workbooks.  It adds what each of them says about its plates, and the lookup
rows of the plates that they name or named before.  Nothing written earlier is changed: of each workbook
and of each plate, the latest refresh counts.  A plate that no workbook names any more is stored as gone.

A refresh counts once its workbooks are in the log.  They are written last, as one file, so a crash at any
point leaves the earlier lookup, and the refresh is simply run again.  One job writes at a time.

Rows lie in buckets by a hash of the plate, and a refresh aggregates only the buckets of its plates.  After
``MOST_REFRESHES`` the store is written whole again, with as many buckets as its size asks for.  Older
folders stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.operators import enrichment
from fleetcost.session import checkpointed

ROWS_PER_BUCKET = 1_000_000
FEWEST_BUCKETS = 8
MOST_REFRESHES = 20

_BEST = "plate string, equip_value decimal(38,6), manuf_year double, model_year double"
CONTRIBUTIONS = f"file_id long, {_BEST}, refresh string, bucket int"
LOOKUP = f"{_BEST}, gone boolean, refresh string, bucket int"
LOG = "number long, refresh string, buckets int, whole boolean, file_id long, modified_at timestamp"
LOOKUP_COLUMNS = ["plate", "equip_value", "manuf_year", "model_year"]


def _best(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.max(c).alias(c) for c in LOOKUP_COLUMNS[1:]))


class LookupStore:
    """What every registry workbook says about its plates, and the lookup built from it, below ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """``buckets`` fixes their number; otherwise it follows the size of the store."""
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    @staticmethod
    def contributions(conformed: DataFrame) -> DataFrame:
        """Per (file, plate): what the file says about the plate."""
        rows = enrichment.registry_rows(conformed).filter(F.col("value_ok") | F.col("years_ok"))
        return rows.groupBy("file_id", "plate").agg(
            F.max(F.when(F.col("value_ok"), F.col("equip_value"))).alias("equip_value"),
            F.max(F.when(F.col("years_ok"), F.col("manuf_year"))).alias("manuf_year"),
            F.max(F.when(F.col("years_ok"), F.col("model_year"))).alias("model_year"),
            F.max("value_ok").alias("has_value"),
            F.max("years_ok").alias("has_years"),
        )

    def _log(self) -> DataFrame:
        """The log from the last time that the store was written whole."""
        log = self.spark.read.schema(LOG).parquet(f"{self.path}/log")
        return log.where(F.col("number") >= log.where("whole").agg(F.max("number")).first()[0])

    @staticmethod
    def _refreshes(log: DataFrame) -> list[T.Row]:
        """One row for each refresh, of which there are few."""
        return log.select("number", "refresh", "buckets").distinct().orderBy("number").collect()

    @staticmethod
    def _files(log: DataFrame) -> DataFrame:
        """The latest refresh of every workbook, and when the workbook had been modified."""
        latest = F.max(F.struct("refresh", "modified_at")).alias("_latest")
        return log.where("file_id IS NOT NULL").groupBy("file_id").agg(latest).select("file_id", "_latest.*")

    def _read(self, what: str, schema: str, refreshes: list[T.Row]) -> DataFrame:
        folder = f"{self.path}/{what}"
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/refresh={r.refresh}" for r in refreshes))

    def _stored(self, log: DataFrame, refreshes: list[T.Row]) -> DataFrame:
        """The contributions that count."""
        return self._read("contributions", CONTRIBUTIONS, refreshes).join(self._files(log).select("file_id", "refresh"), ["file_id", "refresh"], "left_semi")

    def _write(self, files: DataFrame, contributions: DataFrame, lookup: DataFrame, number: int, buckets: int, whole: bool) -> None:
        refresh, bucket = f"{number:012d}-{uuid.uuid4().hex[:8]}", self._bucket(buckets)
        for what, rows in (("contributions", contributions.select("file_id", *LOOKUP_COLUMNS)), ("lookup", lookup.select(*LOOKUP_COLUMNS, "gone"))):
            rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{what}/refresh={refresh}")
        self._publish(files, number, refresh, buckets, whole)

    def _publish(self, files: DataFrame, number: int, refresh: str, buckets: int, whole: bool) -> None:
        """Write the log lines of a refresh, with one that names no workbook, in case there are none."""
        none = self.spark.createDataFrame([(None, None)], "file_id long, modified_at timestamp")
        lines = files.select("file_id", "modified_at").unionByName(none)
        place = (F.lit(number).cast("long").alias("number"), F.lit(refresh).alias("refresh"), F.lit(buckets).alias("buckets"), F.lit(whole).alias("whole"))
        lines.select(*place, "file_id", "modified_at").coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    @staticmethod
    def _bucket(buckets: int) -> Column:
        return F.pmod(F.xxhash64("plate"), F.lit(buckets)).cast("int")

    def _write_whole(self, files: DataFrame, contributions: DataFrame, number: int) -> None:
        buckets = self.buckets or max(FEWEST_BUCKETS, contributions.count() // ROWS_PER_BUCKET)
        self._write(files, contributions, _best(contributions, "plate").withColumn("gone", F.lit(False)), number, buckets, True)

    def build(self, files: DataFrame, conformed: DataFrame) -> None:
        """Store the lookup of ``conformed`` rows of the listed ``files`` (file_id, modified_at)."""
        self._write_whole(files, checkpointed(self.contributions(conformed)), 0)

    def lookup(self) -> DataFrame:
        refreshes = self._refreshes(self._log())
        rows = self._read("lookup", LOOKUP, refreshes)
        if len(refreshes) > 1:
            latest = rows.groupBy("bucket", "plate").agg(F.max("refresh").alias("refresh"))
            rows = rows.join(latest, ["bucket", "plate", "refresh"], "left_semi")
        return rows.where("NOT gone").select(*LOOKUP_COLUMNS)

    def changed_files(self, files: DataFrame) -> DataFrame:
        """Files of a listing that are new or changed since they were taken in."""
        return files.select("file_id", "modified_at").join(self._files(self._log()), ["file_id", "modified_at"], "left_anti")

    def refresh(self, changed: DataFrame, conformed: DataFrame) -> int:
        """Replace what ``changed`` files said by their ``conformed`` rows; returns the number of files."""
        changed = checkpointed(changed.select("file_id", "modified_at"))
        n = changed.count()
        if n == 0:
            return 0
        log = self._log()
        refreshes = self._refreshes(log)
        if len(refreshes) > MOST_REFRESHES:
            self._write_whole(self._files(log), checkpointed(self._stored(log, refreshes)), refreshes[-1].number + 1)
            log = self._log()
            refreshes = self._refreshes(log)
        ids, buckets = changed.select("file_id"), refreshes[-1].buckets
        new = checkpointed(self.contributions(conformed.join(ids, "file_id", "left_semi")).withColumn("bucket", self._bucket(buckets)))
        stored = self._stored(log, refreshes)
        before = stored.join(ids, "file_id", "left_semi")
        plates = checkpointed(new.select("bucket", "plate").union(before.select("bucket", "plate")).distinct())
        touched = [r[0] for r in plates.select("bucket").distinct().collect()]  # no more than there are buckets
        others = stored.where(F.col("bucket").isin(touched)).join(ids, "file_id", "left_anti").join(plates, ["bucket", "plate"], "left_semi")
        columns = ["bucket", *LOOKUP_COLUMNS]
        best = _best(others.select(*columns).unionByName(new.select(*columns)), "bucket", "plate").withColumn("gone", F.lit(False))
        lookup = plates.join(best, ["bucket", "plate"], "left").withColumn("gone", F.col("gone").isNull())
        self._write(changed, new, lookup, refreshes[-1].number + 1, buckets, False)
        return n

"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.session import checkpointed


def running_totals(df: DataFrame, keys: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``df`` with the running sum of each of ``totals`` within ``keys``, in ``order``, its own row included.

    Rows are partitioned by ranges of (keys, order) and checkpointed.  Sums run
    inside each partition, and a group that goes on over several partitions adds what
    lies in the earlier ones.  So no task holds a whole group, however large.
    Null keys form a group.  ``order`` should be unique within a group.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.withColumns({f"_add_{c}": v for c, v in totals.items()})
                          .repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id()))
    by_part = ranged.groupBy("_part", *keys).agg(*(F.sum(f"_add_{c}").alias(f"_sum_{c}") for c in totals))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select(F.col("_part").alias("_in_part"), *(F.col(k).alias(f"_of_{k}") for k in keys),
                             *(F.sum(f"_sum_{c}").over(earlier).alias(f"_before_{c}") for c in totals))
    # Only the first group of a partition can have begun in an earlier one: at most one row for each partition.
    offsets = F.broadcast(offsets.filter(" or ".join(f"_before_{c} is not null" for c in totals)))
    same = F.col("_part") == F.col("_in_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    here = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({f"_here_{c}": F.sum(f"_add_{c}").over(here) for c in totals}).join(offsets, same, "left")
    zero = F.lit(0)
    return summed.select(*df.columns, *((F.col(f"_here_{c}") + F.coalesce(f"_before_{c}", zero)).alias(c) for c in totals))

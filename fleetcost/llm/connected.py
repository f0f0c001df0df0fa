"""Connected components of a large graph whose links may form very large stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: link every larger neighbour
    of a node to the node's smallest neighbour, then do the same among its
    smaller ones.  Both keep components whole, and only per-node minima
    are grouped, with partial sums.  Each step is written to shared storage.
    No links give no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = (both.join(least, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = stored(links.select("x.*").where("a <> b").distinct(), "links")

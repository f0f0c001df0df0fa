"""Placement of documents in a weighted tree of regions, racks and shards.

For each document every shard draws a number from a hash of its own number and the
document's id, exponentially distributed with the shard's weight as rate.  A rack's or region's
draw is the smallest in it, so it is distributed like one with the sum of their weights, and a document
descends from the root to the child with the smallest draw at each level.  A shard that joins, in any
rack, leaves all other draws as they are: a document moves only if the new shard wins, and only
into that shard.  The same holds for a heavier shard, and for every later shard.

The id and the shard count decide, so repeated ids share a shard.  Null ids
count as one id.  Null texts have no bytes.  Slots number the rows of each shard
without gaps; they are counted in parts, and no task sorts a whole shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.common import stored

# For each rack of each region, its shards by number, with their weights.
Tree = list[list[dict[int, float]]]
TREE: Tree = [[{4 * (3 * region + rack) + k: 1.0 for k in range(4)} for rack in range(3)] for region in range(2)]

# Bytes that each document takes besides its text, and rows numbered by one task.
ROW_BYTES = 8
PART_ROWS = 100_000


def grown(tree: Tree, region: int = -1, rack: int = -1, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a rack; it gets the next free number."""
    new = max(shard for racks in tree for shards in racks for shard in shards) + 1
    out = [[dict(shards) for shards in racks] for racks in tree]
    out[region][rack][new] = weight
    return out


def descend(doc_id: Column, tree: Tree) -> Column:
    """The shard that a document descends to."""
    def draw(shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(shard["shard"], doc_id), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    def leaf(shard: int, weight: float) -> Column:
        return F.struct(F.lit(shard).alias("shard"), F.lit(float(weight)).alias("weight"))

    regions = F.array(*(F.array(*(F.array(*(leaf(*s) for s in shards.items())) for shards in racks if shards)) for racks in tree if any(racks)))
    smallest = F.transform(regions, lambda racks: F.array_min(F.transform(racks, lambda shards: F.array_min(F.transform(shards, draw)))))
    return F.array_min(smallest)["shard"]


def with_shards(rows: DataFrame, tree: Tree = TREE) -> DataFrame:
    """``rows`` with the ``shard`` that each ``doc_id`` descends to, and its ``grown_shard`` once one more has joined."""
    return rows.withColumns({"shard": descend(F.col("doc_id"), tree), "grown_shard": descend(F.col("doc_id"), grown(tree))})


def place(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` for each row of ``docs``."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(content.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
    rows = stored(with_shards(rows), "shard-rows")  # fixes the row numbers
    parts = rows.count() // PART_ROWS + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
               .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "row"))
    return (rows.withColumn("within", within).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"), "grown_shard"))

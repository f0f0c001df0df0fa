"""Documents that contain passages of benchmark items.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z lower-cased.  An item's windows are each ``WINDOW`` consecutive words of it; a
shorter item is one window.  A document word is hit if it lies in a place where
the words of any window occur.

Candidates come from winnowing: of each ``SPAN`` neighbouring hashes of ``GRAM``
words, the smallest is kept as a fingerprint.  Two texts that share a window share
all hashes of at least one such span, so they share its smallest, and no document
with a hit is missed.  Items too short for that guarantee are found by the hash of
their first 1, 2, 4 or 7 words, looked up among all of a document's.  Hits are then
extended: the documents found so are searched for every window of the items.

Null and empty texts have no words and no hits; null and empty items have no windows.
Rows of equal id and text get the same result, and are searched once.  Items with
the same id count once.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.common import free_name, let, stored

WINDOW = 13
GRAM = 7
SPAN = WINDOW - GRAM + 1

# Lengths of the openings by which items shorter than a window are looked up.
OPENINGS = (1, 2, 4, 7)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """A hash of each word of a text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    parts = F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # the first and last may be empty
    return F.array_remove(F.transform(parts, lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def gram_hashes(hashes: Column, length: int) -> Column:
    """The hash of each ``length`` consecutive words, from the words' hashes."""
    return let(hashes, lambda h: F.when(F.size(h) < length, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(h, 1, F.size(h) - (length - 1)), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, length))))))


def fingerprints(hashes: Column) -> Column:
    """The distinct smallest gram hashes of all spans of a text."""
    return let(gram_hashes(hashes, GRAM), lambda g: F.array_distinct(F.when(F.size(g) < SPAN, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(g, 1, F.size(g) - (SPAN - 1)), lambda x, i: F.least(x, *(F.get(g, i + k) for k in range(1, SPAN)))))))


def _openings(hashes: Column, lengths: list[int]) -> Column:
    """Hashes of all grams of the given lengths in a document."""
    return F.flatten(F.array(*(gram_hashes(hashes, n) for n in lengths)))


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and ``n_words`` of each document, with ``n_hit`` words and the sorted ids of the ``items`` that occur.

    ``docs`` has ``doc_id``, ``key`` (a hash of the text) and ``text``; ``items`` has ``item_id`` and ``text``.
    """
    items = stored(items.select(F.col("item_id").cast("string").alias("item_id"), word_hashes(F.col("text")).alias("w"))
                   .where(F.size("w") > 0).distinct(), "benchmark-items")
    n = F.size("w")
    short = items.where(n < WINDOW)
    lengths = sorted(r[0] for r in short.select(n).distinct().collect())  # fewer than WINDOW values
    opening = {size: max(o for o in OPENINGS if o <= size) for size in lengths}

    prints = items.where(n >= WINDOW).select(F.explode(fingerprints(F.col("w"))).alias("print"))
    for size, first in opening.items():
        prints = prints.union(short.where(n == size).select(gram_hashes(F.slice("w", 1, first), first)[0]))
    prints = stored(prints.distinct(), "benchmark-prints")
    windows = items.where(n >= WINDOW).select("item_id", F.explode(gram_hashes(F.col("w"), WINDOW)).alias("window"), F.lit(WINDOW).alias("size"))
    for size in lengths:
        windows = windows.union(short.where(n == size).select("item_id", gram_hashes(F.col("w"), size)[0], F.lit(size)))
    windows = stored(windows.groupBy("window", "size").agg(F.collect_set("item_id").alias("items")), "benchmark-windows")

    def own_prints(h: Column) -> Column:
        return F.concat(fingerprints(h), _openings(h, sorted(set(opening.values())))) if lengths else fingerprints(h)

    read = let(word_hashes(F.col("text")), lambda h: F.struct(F.size(h).cast("long").alias("n_words"), own_prints(h).alias("prints")))
    counted = stored(docs.select("doc_id", "key", read.alias("read")).select("doc_id", "key", "read.*"), "document-prints")
    found = counted.select("doc_id", "key", F.explode("prints").alias("print"))
    found = stored(found.join(prints, "print", "left_semi").select("doc_id", "key").distinct(), "benchmark-candidates")

    near = docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["key"] == found["key"]), "left_semi")
    near = near.dropDuplicates(["doc_id", "key"]).select("doc_id", "key", word_hashes(F.col("text")).alias("w"))
    places = None
    for size in [*lengths, WINDOW]:
        some = near.select("doc_id", "key", F.lit(size).alias("size"), F.posexplode(gram_hashes(F.col("w"), size)).alias("at", "window"))
        places = some if places is None else places.union(some)
    places = (places.join(windows, ["window", "size"])
              .groupBy("doc_id", "key").agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("places"),
                                            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate("places", start, lambda s, p: F.struct(
        (s["n"] + F.greatest(p["at"] + p["size"] - F.greatest(p["at"], s["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], p["at"] + p["size"]).alias("end")))
    places = stored(places.select(F.col("doc_id").alias("hit_id"), F.col("key").alias("hit_key"), covered["n"].cast("long").alias("n_hit"), "items"),
                    "benchmark-hits")
    return (counted.join(places, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("key") == F.col("hit_key")), "left")
            .select("doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"  # a twentieth of the words or more


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, the occurring ``items`` and ``contaminated`` for each row of ``docs``."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("key"), F.col(text).alias("text"))
    return _hits(own, items).select("doc_id", "n_words", "n_hit", "items", F.expr(CONTAMINATED).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, unchanged."""
    key, bad_id, bad_key = (free_name(docs, x) for x in ("text_key", "bad_id", "bad_key"))
    marked = docs.withColumn(key, F.xxhash64(F.coalesce(text, F.lit(""))))
    own = marked.select(F.col(doc_id).alias("doc_id"), F.col(key).alias("key"), F.col(text).alias("text"))
    bad = stored(_hits(own, items).where(CONTAMINATED).select(F.col("doc_id").alias(bad_id), F.col("key").alias(bad_key)).distinct(), "contaminated")
    return marked.join(bad, marked[doc_id].eqNullSafe(bad[bad_id]) & (marked[key] == bad[bad_key]), "left_anti").drop(key)

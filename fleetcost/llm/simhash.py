"""Near-duplicate detection by SimHash fingerprints of three-word shingles.

Documents whose 64-bit fingerprints differ in at most ``MAX_BITS`` bits are
linked, and linked documents form groups.  Links are found in an index of
shared bit patterns.  Two codes that differ in three bits or fewer agree on at
least one of any four blocks of their bits, so each code is filed under four
nodes, one for each block.  A node that holds many codes is divided again, by
the blocks of its remaining bits, until each leaf is small; the bits left bound
the size of a leaf, so no code is ever dropped.  In a leaf the codes are sorted
by Gray rank, which puts similar codes next to each other.  Runs of them are
summarised by the bits they share, and runs whose shared bits already differ
too much are skipped together.

Null and empty texts, and texts of white space, have the fingerprint zero and
are linked like any other.  Repeated rows have equal fingerprints.  Rows without
an id belong to groups but never name one that has ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.llm.common import filled, free_name, stored, text_slices
from fleetcost.llm.connected import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# A leaf with more codes is divided again while it has this many free bits or more.
LEAF_CODES = 4096
LEAF_BITS = 12
RUN = 64

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str) -> int:
    """The SimHash of one text: each bit that is set in over half of its shingles' hashes."""
    words = text.encode().lower().split()  # of bytes: folds and splits ASCII only
    grams = [b" ".join(g) for g in zip(*(words[i:] for i in range(SHINGLE_WORDS)))] or ([b" ".join(words)] if words else [])
    if not grams:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], np.uint64).view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * set_bits > len(grams), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", keep_text: bool = False) -> DataFrame:
    """``docs`` with each text's fingerprint as a signed 64-bit integer; a column of that name is replaced."""
    kept = docs.drop(name) if keep_text else docs.drop(name, text)
    schema = T.StructType([*kept.schema, T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            codes = np.array([fingerprint(t) for t in filled(batch, text).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:-1]), pa.array(codes)],
                                              names=schema.names)

    return docs.select(*(f"`{c}`" for c in kept.columns), *([] if keep_text else [text])).mapInArrow(run, schema)


def _blocks(mask: int) -> list[int]:
    """``mask`` with one of four blocks of its free bits added, for each block."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i * len(free) // 4 : (i + 1) * len(free) // 4]) for i in range(MAX_BITS + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _leaves(codes: DataFrame) -> DataFrame:
    """Each code under the (mask, pattern) nodes of the index's leaves."""
    masks = [0]
    nodes = codes.select("code", F.lit(0).cast("long").alias("mask"))
    done = None
    while True:
        below = F.create_map(*(x for m in masks for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(b)) for b in _blocks(m))))))
        masks = sorted({b for m in masks for b in _blocks(m)})
        nodes = nodes.select("code", F.explode(below[F.col("mask")]).alias("mask"))
        nodes = nodes.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        sizes = nodes.groupBy("mask", "pattern").agg(F.count("*").alias("codes")).where("codes > 1")
        nodes = stored(nodes.join(sizes, ["mask", "pattern"]), "simhash-nodes")
        free = 64 - min(m.bit_count() for m in masks)
        large = F.col("codes") > (LEAF_CODES if free > LEAF_BITS else 1 << 62)
        leaves = nodes.where(~large).drop("codes")
        done = leaves if done is None else done.union(leaves)
        nodes = nodes.where(large).select("code", "mask")
        if nodes.isEmpty():
            return done


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the order where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a`` and ``b``: the smallest index of each group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]


def leaf_groups(codes: np.ndarray) -> np.ndarray:
    """For codes in Gray order: the index of the first code of each one's linked group."""
    n = len(codes)
    label = np.arange(n)
    cuts = np.arange(0, n, RUN)
    ones, zeros = np.bitwise_and.reduceat(codes, cuts), np.bitwise_and.reduceat(~codes, cuts)
    shared = ones | zeros
    upper = np.arange(0, len(cuts), 8)
    high_ones, high_zeros = np.bitwise_and.reduceat(ones, upper), np.bitwise_and.reduceat(zeros, upper)
    high = high_ones | high_zeros
    for i, at in enumerate(cuts):
        top = i // 8
        apart = np.bitwise_count((high_ones[top] ^ high_ones[top:]) & high[top] & high[top:])  # differences of upper nodes
        near = top + np.flatnonzero(apart <= MAX_BITS)
        runs = (near[:, None] * 8 + np.arange(8)).ravel()
        runs = runs[(runs >= i) & (runs < len(cuts))]
        above = high[top] & high[runs // 8]
        more = np.bitwise_count((ones[i] ^ ones[runs]) & shared[i] & shared[runs] & ~above)
        runs = runs[apart[runs // 8 - top] + more <= MAX_BITS]
        others = (cuts[runs][:, None] + np.arange(RUN)).ravel()
        others = others[others < n]
        a, b = np.nonzero(np.bitwise_count(codes[at : at + RUN][:, None] ^ codes[others]) <= MAX_BITS)
        label = _roots(label, a + at, others[b])
    return label


def _leaf_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning link for every code that has a close one earlier in its leaf; rows come sorted by leaf."""
    rest = np.empty((0, 3), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        codes = np.ascontiguousarray(rows[:, 2]).view(np.uint64)
        new = np.flatnonzero(np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]))
        order = np.lexsort((_gray_rank(codes), np.repeat(np.arange(len(new)), np.diff([*new, len(rows)]))))
        codes = codes[order]
        sizes = np.diff([*new, len(rows)])
        leaf = np.repeat(np.arange(len(new)), sizes)
        label = np.arange(len(codes))
        small = np.repeat(sizes <= RUN, sizes)
        for apart in range(1, RUN):  # leaves of one run: each code against those after it, in all leaves at once
            same = np.flatnonzero((leaf[apart:] == leaf[:-apart]) & small[apart:])
            if not len(same):
                break
            close = same[np.bitwise_count(codes[same] ^ codes[same + apart]) <= MAX_BITS]
            label = _roots(label, close, close + apart)
        for i in np.flatnonzero(sizes > RUN):
            label[new[i] : new[i] + sizes[i]] = new[i] + leaf_groups(codes[new[i] : new[i] + sizes[i]])
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(codes[linked].view(np.int64)), pa.array(codes[label[linked]].view(np.int64))], names=["a", "b"])

    for batch in batches:
        rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
        rows = np.concatenate([rest, rows])
        last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1)) if len(rows) else []
        cut = last[-1] + 1 if len(last) else 0
        rest = rows[cut:]
        if cut:
            yield links(rows[:cut])
    if len(rest):
        yield links(rest)


def group_codes(codes: DataFrame) -> DataFrame:
    """``code`` and ``root`` for every one of the distinct ``codes`` that is linked to another."""
    leaves = _leaves(codes).select("mask", "pattern", "code")
    links = leaves.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern").mapInArrow(_leaf_links, "a long, b long")
    return components(links).withColumnsRenamed({"node": "code"})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest id of the group, for each row of ``docs``."""
    prints = stored(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))), "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumnRenamed("fingerprint", "code")
    firsts = stored(firsts, "simhash-codes")
    rooted = firsts.join(group_codes(firsts.select("code")), "code", "left").withColumn("root", F.coalesce("root", "code"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = stored(rooted.join(heads, "root").select(F.col("code").alias("fingerprint"), "component_id"), "simhash-groups")
    return prints.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The row of each group with the smallest id, all columns kept; equal ids go by text, and repeated rows stay once."""
    key = free_name(docs, "text_key")
    marked = docs.withColumn(key, F.xxhash64(F.coalesce(text, F.lit(""))))
    groups = near_duplicates(marked.select(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.col(key).alias("key"))
                                           .alias("doc_id"), F.col(text).alias("text")))
    heads = groups.select("component_id.*").distinct()
    id_key = free_name(docs, "id_key")
    heads = stored(heads.select(F.col("id").alias(id_key), F.col("key").alias(key)), "simhash-kept")
    kept = marked.join(heads, marked[doc_id].eqNullSafe(heads[id_key]) & (marked[key] == heads[key]), "left_semi")
    return kept.dropDuplicates([doc_id, key]).drop(key)

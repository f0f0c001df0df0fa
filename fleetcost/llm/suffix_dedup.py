"""Removal of long byte strings that occur more than once, by suffix arrays.

A window is ``WINDOW`` bytes of one text.  A byte goes if a window over it also starts
anywhere else, in the same document or another; all places of it go, the first included.
What a text loses depends on its content alone, so equal texts are searched once, and
lose everything if they have a window.

1. Every window has an anchor, the ``GRAM`` bytes in it with the smallest hash.  Equal
   windows have equal anchors, so only windows whose anchor occurs again are looked at.
2. Neighbouring windows with the same anchor travel as one string to their anchor's shard.
   A shard sorts the suffixes of its different strings by Larsson and Sadakane's
   refinement, starting from eight bytes and doubling, and only where suffixes still tie.
   Kasai's rule then gives the common prefixes of neighbours, for all strings in step.
3. An anchor with more windows than a shard should hold, like one in a passage that many documents
   share, has several shards.  Each publishes 128-bit digests of its different windows in sorted
   order.  The list is cut into ranges by binary search, and so is each window looked up in the
   merged lists of its range.

Null, empty and short texts have no windows and stay whole.  Repeated rows are copies of each
other.  Very long texts are hashed and packed alone; their windows spread over shards like others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetcost.llm.common import filled, free_name, stored, text_bytes, text_slices
from fleetcost.llm.substring_dedup import mixed

WINDOW = 400
GRAM = 100

# Bytes of strings that one shard should hold.
SHARD_BYTES = 2 << 20
# Text bytes whose windows are hashed at once. Each takes about a hundred bytes of memory.
SLICE_BYTES = 1 << 20

PLACE_BITS = np.uint64(34)  # of a number that holds a byte's place below the top bits of a hash
END = 0xFF  # closes a string in a suffix array; UTF-8 has no such byte
PLACE = np.dtype([("h1", "<i8"), ("h2", "<i8"), ("start", "<i4"), ("windows", "<i4")])
RUNS = "h1 long, h2 long, start int, windows int"


class Hashes:
    """Hashes of spans of ``data``, from running sums of a polynomial modulo 2^64."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        base = 0x9E3779B97F4A7C15 + 2 * seed  # odd, so it has an inverse
        table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(data), base, np.uint64)]))
        self.down = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(data), pow(base, -1, 1 << 64), np.uint64)]))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * powers[:-1])])

    def of(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mixed((self.sums[starts + size] - self.sums[starts]) * self.down[starts])

    def all(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * self.down[:n]) if n > 0 else self.sums[:0]


def anchored_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and runs of windows with one anchor: row, first byte within all, windows and anchor."""
    data, offsets = text_bytes(texts)
    grams = Hashes(data).all(GRAM)
    low = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)  # the first of equal ones
    width, span = 1, WINDOW - GRAM + 1
    while width < span:  # minima over twice as many grams each time
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        width += step
    windows = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    new = np.ones(len(low), bool)
    new[1:] = low[1:] != low[:-1]
    new[offsets[:-1][offsets[:-1] < len(low)]] = True
    new[(offsets[:-1] + windows)[offsets[:-1] + windows < len(low)]] = True  # windows over two texts are no windows
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(low)))
    row = np.searchsorted(offsets, at, side="right") - 1
    real = at < (offsets[:-1] + windows)[row]
    return data, row[real], at[real], size[real], grams[low[at[real]] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))]


def suffix_order(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes of the strings in ``data`` in order; each string ends with ``END``, equal rests go by string."""
    n = len(data)
    string = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    left = np.append(starts[1:], n)[string] - np.arange(n)  # bytes up to the string's end
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.where(k < left, padded[k : n + k], 0).astype(np.uint64)
    order = np.argsort(key, kind="stable")  # equal rests are in the order of their strings
    new = np.ones(n, bool)
    new[1:] = (key[order[1:]] != key[order[:-1]]) | (left[order[1:]] <= 8)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    depth = 8
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] * (n + 1) + rank[np.minimum(at + depth, n - 1)]
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[slots] = at
        new[slots] = np.append(True, key[1:] != key[:-1])
        rank[at] = np.maximum.accumulate(np.where(new[slots], slots, 0))
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the first ``counts`` suffixes of each string: the suffix before it in order, and the bytes they share, up to ``WINDOW``.

    By Kasai's rule the next suffix of a string shares at most one byte less, so no byte is compared from the start
    again.  One step compares a byte in every string.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    at, end, have = starts.copy(), starts + counts, np.zeros(len(starts), np.int64)
    while len(at):
        other = before[at]
        x, y = at + have, other + have
        more = (have < WINDOW) & (other >= 0) & (data[np.minimum(x, n - 1)] == data[np.minimum(y, n - 1)]) & (data[np.minimum(x, n - 1)] != END)
        have = have + more
        done = at[~more]
        shared[done] = have[~more]
        at = at + ~more
        have = np.where(more, have, np.maximum(have - 1, 0))
        open_ = at < end
        if not open_.all():
            at, end, have = at[open_], end[open_], have[open_]
    return before, shared


def repeated_windows(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of different strings in a row: their bytes, where each starts, which bytes start a window that occurs again,
    and which of these are the first of their kind in suffix order."""
    data = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)
    sizes = np.array(list(map(len, strings)), np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    before, shared = common_prefixes(data, suffix_order(data, starts), starts, sizes - WINDOW + 1)
    later = shared >= WINDOW
    first = np.zeros(len(data), bool)
    first[before[later]] = True
    return data, starts, later | first, first & ~later


def _pack(batches: Iterator[pa.RecordBatch], buckets: int, most: int) -> Iterator[pa.RecordBatch]:
    """Strings of windows whose anchor occurs again, packed for each shard."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for batch in text_slices(batches, "text", SLICE_BYTES):
        shared = pa.concat_arrays([batch.column("shared")]).flatten()
        anchors, first = np.unique(shared.field("anchor").to_numpy().view(np.uint64), return_index=True)
        times = shared.field("n").to_numpy()[first]
        data, row, at, windows, anchor = anchored_runs(filled(batch, "text"))
        again = np.isin(anchor, anchors)
        row, at, windows, anchor = row[again], at[again], windows[again], anchor[again]
        if not len(at):
            continue
        offsets = text_bytes(filled(batch, "text"))[1]
        places = np.empty(len(at), PLACE)
        for h in ("h1", "h2"):
            places[h] = batch.column(h).to_numpy()[row]
        places["start"], places["windows"] = at - offsets[row], windows
        parts = -(-times[np.searchsorted(anchors, anchor)] // most)
        salt = mixed(places["h1"].astype(np.uint64) + at.astype(np.uint64)) % parts.astype(np.uint64)
        shard = np.where(parts > 1, np.uint64(buckets) + (mixed(anchor + salt) >> np.uint64(8)), anchor % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        used, begin = np.unique(shard[order], return_index=True)
        whole, out = data.tobytes(), []
        for s, i, j in zip(used.tolist(), begin.tolist(), [*begin[1:].tolist(), len(order)]):
            mine = order[i:j]
            text = b"".join([whole[a : a + w + WINDOW - 1] for a, w in zip(at[mine].tolist(), windows[mine].tolist())])
            out.append((s, s >= buckets, squeeze(places[mine].tobytes()), squeeze(text)))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["shard", "split", "places", "strings"])


def _search(shard: pa.Table, ranges: int) -> pa.Table:
    """Runs of repeated windows in a shard; if its anchor has several shards, also sorted digests of its different windows."""
    unpack = zstandard.ZstdDecompressor().decompress
    places = np.concatenate([np.frombuffer(unpack(x), PLACE) for x in shard.column("places").to_pylist()])
    text = b"".join(map(unpack, shard.column("strings").to_pylist()))
    sizes = places["windows"].astype(np.int64) + WINDOW - 1
    number: dict[bytes, int] = {}
    ends = np.cumsum(sizes).tolist()
    of_place = np.array([number.setdefault(text[a:b], len(number)) for a, b in zip([0, *ends], ends)])
    strings = list(number)
    data, starts, repeated, first = repeated_windows(strings)
    times = np.bincount(of_place)
    for s in np.flatnonzero(times > 1).tolist():
        repeated[starts[s] : starts[s] + len(strings[s]) - WINDOW + 1] = True

    edge = np.diff(np.concatenate([[0], repeated.view(np.int8), [0]]))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    string = np.searchsorted(starts, begin, side="right") - 1
    upto = np.searchsorted(string, np.arange(len(strings) + 1))
    many = np.diff(upto)[of_place]
    place = np.repeat(np.arange(len(places)), many)
    run = np.arange(len(place)) - np.repeat(np.cumsum(many) - many, many) + upto[of_place[place]]
    found = {"h1": places["h1"][place], "h2": places["h2"][place], "start": (places["start"][place] + begin[run] - starts[string[run]]).astype(np.int32),
             "windows": (end - begin)[run].astype(np.int32)}
    out = pa.table(found | {"range": pa.nulls(len(place), pa.int32()), "digests": pa.nulls(len(place), pa.binary())})
    if not shard.column("split")[0].as_py():
        return out
    one = np.zeros(len(data), bool)  # one place for each different window
    for s, size in zip(starts.tolist(), map(len, strings)):
        one[s : s + size - WINDOW + 1] = True
    at = np.flatnonzero(one & (~repeated | first | np.repeat(times > 1, np.diff(np.append(starts, len(data))))))
    string = np.searchsorted(starts, at, side="right") - 1
    place = np.unique(of_place, return_index=True)[1][string]
    rows = np.empty(len(at), [("d1", "<u8"), ("d2", "<u8"), *PLACE.descr])
    rows["d1"], rows["d2"] = Hashes(data, 2).of(at, WINDOW), Hashes(data, 3).of(at, WINDOW)
    rows["h1"], rows["h2"], rows["windows"] = places["h1"][place], places["h2"][place], 1
    rows["start"] = places["start"][place] + at - starts[string]
    rows = rows[np.argsort(rows["d1"], kind="stable")]
    cuts = np.searchsorted(rows["d1"], (np.arange(1, ranges, dtype=np.float64) * 2.0**64 / ranges).astype(np.uint64))
    lists = [x.tobytes() for x in np.split(rows, cuts)]
    empty = np.zeros(len(lists), np.int64)
    return pa.concat_tables([out, pa.table({"h1": empty, "h2": empty, "start": empty.astype(np.int32), "windows": empty.astype(np.int32),
                                            "range": pa.array(range(len(lists)), pa.int32()), "digests": pa.array(lists, pa.binary())})])


def _merge(lists: pa.Table) -> pa.Table:
    """Windows whose digest is in the sorted lists of more than one shard."""
    kind = np.dtype([("d1", "<u8"), ("d2", "<u8"), *PLACE.descr])
    rows = np.concatenate([np.frombuffer(x, kind) for x in lists.column("digests").to_pylist()])
    merged = np.sort(rows[["d1", "d2"]], order=["d1", "d2"])
    both = merged["d1"][:-1][(merged["d1"][1:] == merged["d1"][:-1]) & (merged["d2"][1:] == merged["d2"][:-1])]
    at = np.searchsorted(both, rows["d1"])
    rows = rows[np.append(both, np.uint64(0))[at] == rows["d1"]] if len(both) else rows[:0]
    return pa.table({c: rows[c] for c in PLACE.names})


Finish = Callable[[bytes, list[tuple[int, int]]], tuple]


def kept_bytes(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the removed spans."""
    cuts = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def kept_and_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple:
    return kept_bytes(data, spans), [{"start": a, "end": b} for a, b in spans]


def _spans(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Bytes that runs of windows cover, as spans that don't touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["start"], r["start"] + r["windows"] + WINDOW - 1) for r in runs or ()):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, finish: Finish = kept_and_spans,
                   columns: str = "kept binary, removed array<struct<start: long, end: long>>",
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``columns`` that ``finish`` makes from each text's bytes and its removed spans.

    A column of ``docs`` named like a new one is replaced.
    """
    spark = docs.sparkSession
    key = {"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")}
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("id"), F.col(text).alias("text"))
    texts = texts.where(F.octet_length("text") >= WINDOW).withColumns(key)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            _, row, _, _, anchor = anchored_runs(filled(batch, "text"))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "h1", "h2")), pa.array(np.diff(batch_sizes(batch))),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(anchor.view(np.int64)))],
                                             names=["id", "h1", "h2", "bytes", "anchors"])

    def batch_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return text_bytes(filled(batch, "text"))[1]

    rows = stored(texts.mapInArrow(anchors, "id long, h1 long, h2 long, bytes long, anchors array<long>"), "suffix-anchors")
    each = stored(rows.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bytes").alias("bytes"),
                                               F.first("anchors").alias("anchors")), "suffix-texts")
    one = each.select("id", "h1", "h2", F.explode("anchors").alias("anchor"))
    again = stored(one.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "suffix-repeats")
    size = (again.agg(F.sum("n")).first()[0] or 0) * (WINDOW + (WINDOW - GRAM) // 2)
    buckets, most = max(spark.sparkContext.defaultParallelism, size // SHARD_BYTES + 1), SHARD_BYTES // (WINDOW + WINDOW // 2)
    shared = one.join(again, "anchor").groupBy("id", "h1", "h2").agg(F.collect_list(F.struct("anchor", "n")).alias("shared"))

    strings = texts.join(shared, ["id", "h1", "h2"]).select("h1", "h2", "text", "shared").mapInArrow(
        lambda batches: _pack(batches, buckets, most), "shard long, split boolean, places binary, strings binary")
    found = stored(strings.groupBy("shard").applyInArrow(lambda t: _search(t, buckets), f"{RUNS}, range int, digests binary"), "suffix-runs")
    merged = found.where("range is not null").select("range", "digests").groupBy("range").applyInArrow(_merge, RUNS)
    copies = each.where("copies > 1").select("h1", "h2", F.lit(0).alias("start"), (F.col("bytes") - (WINDOW - 1)).cast("int").alias("windows"))
    runs = found.where("range is null").select("h1", "h2", "start", "windows").union(merged).union(copies)

    names = {c: free_name(docs, c) for c in ("h1", "h2", "repeated_runs")}
    runs = runs.groupBy("h1", "h2").agg(F.collect_list(F.struct("start", "windows")).alias("runs")).toDF(*names.values())
    new = T.StructType.fromDDL(columns)
    types = [f.type for f in to_arrow_schema(new)]
    made = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in {text.lower(), *made}]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            results = [finish((t or "").encode(), _spans(r))
                       for t, r in zip(batch.column(text).to_pylist(), batch.column(names["repeated_runs"]).to_pylist())]
            arrays = [batch.column(f.name) for f in kept] + list(map(pa.array, zip(*results), types))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in [*kept, *new]])

    marked = docs.withColumns({names["h1"]: F.xxhash64(text), names["h2"]: F.xxhash64(F.lit(1), text)})
    joined = marked.join(runs, [names["h1"], names["h2"]], "left")
    return joined.select(*(f"`{f.name}`" for f in kept), text, names["repeated_runs"]).mapInArrow(cut, T.StructType([*kept, *new]))

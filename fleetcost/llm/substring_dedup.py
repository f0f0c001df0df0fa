"""Removal of passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document.  A word goes if a
window over it has the same words as a window that starts earlier: in a document
with a smaller id, or further up in the same one.

Windows are counted by partitioning them like the k-mers of a genome.  Every
window has a minimiser, the smallest hash of its ``GRAM``-word parts.
Equal windows have equal minimisers, so first only short marks of the minimisers
travel, to find those that several documents have.  Windows with such a one then go
to its bucket; neighbours mostly share it, so they travel together, as one packed
string of words.  There sorting finds equal windows, which are compared word by
word, so that no two different ones count as equal.

Parts that are very frequent in a sample of the texts, like those of a passage
which a third of all documents share, come last in the choice of the minimiser,
as their bucket would get too much.  A window of nothing else travels alone, whether
or not others have it.  Equal windows meet in any case, so the sample changes only
the balance.  Each task keeps only the earliest of equal windows in a slice of text.
The others are known to be repeats and go past the buckets.

Null, empty and short texts have no windows and lose nothing.  Rows with the
same id are one document if their texts are equal, and go by text hash
otherwise.  Rows without an id come after all others.  A very long text is handled
in one piece, at about forty bytes of memory for each of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.llm.common import filled, free_name, stored, text_bytes, text_slices

WINDOW = 20
# Long enough that different sentences seldom share one.
GRAM = 8

# Text bytes whose windows one bucket should hold.
BUCKET_BYTES = 4 << 20

# Text bytes whose minimisers are compared at once.
MARKS_BYTES = 64 << 20

# The sample that finds frequent parts: this share of the rows, but at least so many.
SAMPLE_SHARE = 0.001
SAMPLE_ROWS = 20_000

# Text bytes whose windows are hashed at once. Each takes about forty bytes of memory.
SLICE_BYTES = 1 << 20

NO_ID = np.iinfo(np.int64).max
MARK = np.dtype([("id", "<i8"), ("key", "<i4"), ("mark", "<i4")])
RUN = np.dtype([("id", "<i8"), ("key", "<i4"), ("start", "<i4"), ("windows", "<i4")])
SPACE = 0x20


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit integer."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word, from running sums of a polynomial modulo 2^64."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    values = _BYTE[np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]]
    values *= np.cumprod(np.full(len(values), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    down = np.cumprod(np.full(len(values) + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    return mixed((sums[offsets[1:]] - sums[offsets[:-1]]) * down[offsets[:-1]])


def _row_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring values, put together from those of rows of 1, 2, 4, ... values."""
    part, size, whole, done = values, 1, values[:0], 0
    while len(values) >= width:
        power = np.uint64(pow(_BASE, size, 1 << 64))
        if width & size:
            if done:
                whole = whole[: len(part) - done] * power
                whole += part[done:]
            else:
                whole = part
            done += size
        if done == width:
            return mixed(whole)
        longer = part[:-size] * power
        longer += part[size:]
        part, size = longer, 2 * size
    return values[:0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of texts in a row start and end, and how many lie before each text."""
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    last = inside
    last[:-1] &= ~(inside[1:] & ~first[1:])
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_numbers(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, the same for equal words only, and the word of each number; ``data`` holds the bytes in a row."""
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])
    words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    found = words.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


class Windows:
    """The windows of the texts in a slice: hash, minimiser, row, first word in the text and in the slice."""

    def __init__(self, texts: pa.Array, frequent: np.ndarray = np.empty(0, np.uint64)):
        data, offsets = text_bytes(texts)
        starts, ends, before = word_spans(data, offsets)
        self.sizes = ends - starts
        self.letters = data[(data != SPACE) & ((data < 0x09) | (data > 0x0D))]
        self.numbers, different = word_numbers(self.letters, self.sizes)
        words = _word_hashes(different)[self.numbers]
        row = np.repeat(np.arange(len(texts)), np.diff(before))
        n = max(0, len(words) - WINDOW + 1)
        self.at = at = np.flatnonzero(row[:n] == row[WINDOW - 1 :][:n]) if n else np.empty(0, np.int64)
        self.row, self.start = row[at], at - before[row[at]]
        self.hash = _row_hashes(words, WINDOW)[at]
        low = _row_hashes(words, GRAM)
        self.grams = low[row[: len(low)] == row[GRAM - 1 :][: len(low)]]
        last = np.uint64(0xFFFFFFFFFFFFFFFF)
        low = np.where(np.isin(low, frequent), last, low)
        width, span = 1, WINDOW - GRAM + 1
        while width < span:  # minima over twice as many grams each time
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
            width += step
        self.alone = low[at] == last
        self.minimiser = np.where(self.alone, self.hash, low[at])

    def marks(self) -> np.ndarray:
        """The upper half of each minimiser.  Different ones with one mark only let more windows travel."""
        return (self.minimiser >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """All words, each followed by a space, and where each one starts and the last one ends."""
        starts = np.concatenate([np.zeros(1, np.int64), np.cumsum(self.sizes + 1)])
        out = np.full(starts[-1], SPACE, np.uint8)
        inside = np.ones(len(out), bool)
        inside[starts[1:] - 1] = False
        out[inside] = self.letters
        return out.tobytes(), starts


def _frequent(docs: DataFrame, buckets: int) -> np.ndarray:
    """Hashes of the word groups that could fill a bucket as minimisers, being in up to 13 windows each time they occur."""
    share = (WINDOW - GRAM + 1) * buckets
    sample = docs.select("text").sample(min(1.0, max(SAMPLE_SHARE, SAMPLE_ROWS / max(1, docs.count()))), seed=7)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found, counts = np.unique(Windows(filled(batch, "text")).grams, return_counts=True)
            many = counts * 2 * share > counts.sum()
            found, counts = np.append(found[many], np.uint64(0)), np.append(counts[many], counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["gram", "times"])

    counts = stored(sample.mapInArrow(run, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")),
                    "substring-sample")
    total = counts.where("gram = 0").agg(F.sum("times")).first()[0] or 0
    frequent = counts.where((F.col("times") * share > total) & (F.col("gram") != 0)).select("gram")
    return np.sort(np.array([r[0] for r in frequent.collect()], np.int64).view(np.uint64))  # fewer than 13 for each bucket


def _runs(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Windows in a row as runs; ``new`` marks the first window of each."""
    at = np.flatnonzero(new)
    runs = np.empty(len(at), RUN)
    runs["id"], runs["key"], runs["start"], runs["windows"] = ids[at], keys[at], starts[at], np.diff([*at, len(new)])
    return runs


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any column differs from the row before; true for the first row."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and keys of the rows in ascending order, and that order."""
    ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
    order = np.lexsort((keys, ids))
    return ids[order], keys[order], order


def _shared_marks(docs: DataFrame, frequent: Broadcast, parts: int) -> DataFrame:
    """``id`` and ``key`` of documents, with the marks of those minimisers that other documents have too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids, keys, order = _places(batch)
            w = Windows(filled(batch.take(pa.array(order)), "text"), frequent.value)
            at = np.flatnonzero(_changes(w.row, w.minimiser) & ~w.alone)
            if not len(at):
                continue
            marks = np.empty(len(at), MARK)
            marks["id"], marks["key"], marks["mark"] = ids[w.row[at]], keys[w.row[at]], w.marks()[at]
            part = (w.minimiser[at] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            used, first = np.unique(part[order], return_index=True)
            packed = [squeeze(_by_column(x)) for x in np.split(marks[order], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed)], names=["part", "marks"])

    return (
        docs.mapInArrow(run, "part long, marks binary").groupBy("part")
        .applyInArrow(_marks_of_several, "id long, key int, mark int")
        .groupBy("id", "key").agg(F.collect_list("mark").alias("marks"))
    )


def _by_column(marks: np.ndarray) -> bytes:
    """Marks column by column, with the steps between ids, which are small."""
    return np.diff(marks["id"], prepend=0).tobytes() + marks["key"].tobytes() + marks["mark"].tobytes()


def _marks_of_several(table: pa.Table) -> pa.Table:
    """The marks that more than one document has, once for each of these."""
    unpack = zstandard.ZstdDecompressor().decompress
    ids, keys, marks = [], [], []
    for data in map(unpack, table.column("marks").to_pylist()):
        n = len(data) // MARK.itemsize
        ids.append(np.cumsum(np.frombuffer(data, np.int64, n)))
        keys.append(np.frombuffer(data, np.int32, n, 8 * n))
        marks.append(np.frombuffer(data, np.int32, n, 12 * n))
    ids, keys, marks = map(np.concatenate, (ids, keys, marks))
    order = np.argsort(marks, kind="stable")
    new = _changes(marks[order])
    order = order[~new | np.append(~new[1:], False)]  # marks that come again
    order = order[np.lexsort((keys[order], ids[order], marks[order]))]
    ids, keys, marks = ids[order], keys[order], marks[order]
    new = _changes(marks) if len(marks) else np.empty(0, bool)
    one = _changes(marks, ids, keys) if len(marks) else new
    group = np.cumsum(new) - 1
    kept = one & (np.bincount(group[one], minlength=1)[group] > 1)
    return pa.table({"id": ids[kept], "key": keys[kept], "mark": marks[kept]})


def _packed(docs: DataFrame, columns: list[str], frequent: Broadcast, buckets: int) -> DataFrame:
    """``bucket`` with packed ``runs`` of neighbouring windows and their ``words``, for each slice of text.

    ``columns`` names the id, the key, the text and the shared marks.  Only windows that another document may have are sent.  Runs that repeat earlier windows of their slice
    have no words and a bucket below zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        named = (b.select(columns).rename_columns(["id", "key", "text", "marks"]) for b in batches)
        for batch in text_slices(named, "text", SLICE_BYTES):
            ids, keys, order = _places(batch)
            batch = batch.take(pa.array(order))
            w = Windows(filled(batch, "text"), frequent.value)
            if not len(w.hash):
                continue
            shared = batch.column("marks")
            shared = (np.repeat(np.arange(len(ids)), pc.fill_null(pc.list_value_length(shared), 0)) << 32) + shared.flatten().to_numpy()
            sought = w.alone | np.isin((w.row << 32) + w.marks(), shared)
            ids, keys = ids[w.row], keys[w.row]
            repeated = repeats(w.hash, w.numbers, w.at, ids, keys, w.start)
            out = []
            known = np.flatnonzero(repeated)
            if len(known):
                runs = _runs(ids[known], keys[known], w.start[known], _changes(w.row[known], w.at[known] - np.arange(len(known))))
                out.append((-1 - int(w.hash[0] % np.uint64(buckets)), squeeze(runs.tobytes()), b""))
            bucket = (w.minimiser % np.uint64(buckets)).astype(np.int64)
            sent = np.flatnonzero(sought & ~repeated)
            if len(sent):
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                new = _changes(bucket[sent], w.row[sent], w.at[sent] - np.arange(len(sent)))
                runs = _runs(ids[sent], keys[sent], w.start[sent], new)
                words, starts = w.spaced()
                first = w.at[sent[new]]
                strings = [words[i:j] for i, j in zip(starts[first].tolist(), starts[first + runs["windows"] + WINDOW - 1].tolist())]
                used, first = np.unique(bucket[sent[new]], return_index=True)
                for b, i, j in zip(used.tolist(), first.tolist(), [*first[1:].tolist(), len(runs)]):
                    out.append((b, squeeze(runs[i:j].tobytes()), squeeze(b"".join(strings[i:j]))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["bucket", "runs", "words"])

    return docs.mapInArrow(run, "bucket long, runs binary, words binary")


def repeats(hashes: np.ndarray, numbers: np.ndarray, at: np.ndarray, ids: np.ndarray, keys: np.ndarray,
            starts: np.ndarray) -> np.ndarray:
    """Which windows have the words of one at an earlier place.

    Windows come in the order of their places.  Each begins at word ``at`` of ``numbers``; equal hashes only suggest equal words.
    """
    order = np.argsort(hashes, kind="stable")
    new = _changes(hashes[order])
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.flatnonzero(first != np.arange(len(first)))
    same = np.ones(len(later), bool)
    for i in range(WINDOW):
        same &= numbers[at[later] + i] == numbers[at[first[later]] + i]
    for shared in np.unique(first[later[~same]]):  # different windows with one hash
        seen: dict[bytes, int] = {}
        for i in np.flatnonzero(first == shared).tolist():
            first[i] = seen.setdefault(numbers[at[i] : at[i] + WINDOW].tobytes(), i)
    return (ids != ids[first]) | (keys != keys[first]) | (starts != starts[first])


def _unpacked_words(packed: pa.ChunkedArray) -> np.ndarray:
    """Numbers of the words in packed strings, the same for equal words only."""
    unpack = zstandard.ZstdDecompressor().decompress
    data = np.frombuffer(b"".join(unpack(x.as_buffer()) for x in packed if len(x.as_buffer())), np.uint8)
    gap = data == SPACE
    return word_numbers(data[~gap], np.diff(np.flatnonzero(gap), prepend=-1) - 1)[0]


def _repeated_runs(table: pa.Table) -> pa.Table:
    """The runs of windows in one bucket that repeat an earlier window."""
    unpack = zstandard.ZstdDecompressor().decompress
    runs = np.concatenate([np.frombuffer(unpack(x), RUN) for x in table.column("runs").to_pylist()])
    numbers = _unpacked_words(table.column("words"))
    if len(numbers):
        size = runs["windows"].astype(np.int64)
        word = np.cumsum(size + WINDOW - 1) - size - WINDOW + 1
        order = np.lexsort((runs["start"], runs["key"], runs["id"]))
        runs, size, word = runs[order], size[order], word[order]
        run = np.repeat(np.arange(len(runs)), size)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
        at, ids, keys, starts = word[run] + nth, runs["id"][run], runs["key"][run], runs["start"][run] + nth
        hashes = _row_hashes(mixed(np.arange(1, numbers.max() + 2, dtype=np.uint64))[numbers], WINDOW)[at]
        found = np.flatnonzero(repeats(hashes, numbers, at, ids, keys, starts))
        runs = _runs(ids[found], keys[found], starts[found], _changes(run[found], found - np.arange(len(found))))
    return pa.table({name: np.ascontiguousarray(runs[name]) for name in RUN.names})


def _without(text: str, runs: list[dict] | None) -> tuple[list[bytes], int]:
    """The words of a text that no run of repeated windows covers, and how many there were."""
    words = text.encode().split()  # of bytes: splits at ASCII white space only
    if not runs:
        return words, len(words)
    change = np.zeros(len(words) + 1, np.int64)
    for r in runs:
        change[r["start"]] += 1
        change[r["start"] + r["windows"] + WINDOW - 1] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()], len(words)


Finish = Callable[[str, list[bytes], int], tuple]


def kept_text(text: str, kept: list[bytes], n_words: int) -> tuple:
    """The text as it is if all of its words stay, else the kept words joined by a space."""
    return (text if len(kept) == n_words else b" ".join(kept).decode(),)


def remove_repeats(docs: DataFrame, finish: Finish = kept_text, columns: str = "text string",
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``columns`` that ``finish`` makes from each text, its kept words and its number of words.

    The default replaces the text; rows keep all other columns, and stay even if no word does.
    """
    at, key, runs = (free_name(docs, c) for c in ("place_id", "text_key", "repeated_runs"))
    marked = docs.withColumns({at: F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID))),
                               key: F.shiftright(F.xxhash64(F.coalesce(text, F.lit(""))), 32).cast("int")})
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parallel = docs.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallel, size // BUCKET_BYTES + 1)
    place = marked.select(F.col(at).alias("id"), F.col(key).alias("key"), F.col(text).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(place, buckets))
    shared = _shared_marks(place, frequent, max(parallel, size // MARKS_BYTES + 1)).toDF(at, key, runs)
    # Both joins take all columns of the same rows, so that Spark shuffles the texts once for the two.
    sought = marked.join(shared, [at, key], "left")
    repeats = (
        _packed(sought, [at, key, text, runs], frequent, buckets).groupBy("bucket")
        .applyInArrow(_repeated_runs, "id long, key int, start int, windows int")
        .groupBy("id", "key").agg(F.collect_set(F.struct("start", "windows")).alias(runs)).toDF(at, key, runs)
    )
    joined = marked.join(repeats, [at, key], "left")
    new = T.StructType.fromDDL(columns)
    made = {f.name.lower(): i for i, f in enumerate(new)}
    out = [f for f in docs.schema if f.name.lower() in made or f.name != text]
    fields = [new[made[f.name.lower()]] if f.name.lower() in made else f for f in out]
    fields += [f for f in new if f.name.lower() not in {x.name.lower() for x in out}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            rows = [finish(t, *_without(t or "", r)) if t is not None else finish(t, [], 0)
                    for t, r in zip(batch.column(text).to_pylist(), batch.column(runs).to_pylist())]
            arrays = [pa.array([r[made[f.name.lower()]] for r in rows]) if f.name.lower() in made else batch.column(f.name)
                      for f in fields]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in fields])

    return joined.select(*(f"`{c}`" for c in docs.columns), runs).mapInArrow(run, T.StructType(fields))

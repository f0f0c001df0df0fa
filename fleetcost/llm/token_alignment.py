"""Alignment of the tokens that two tokenizers give the same text.

Both cut a space and the text after it into tokens.  Where tokens of both end at the
same byte, the text is cut into groups.  Two tokens are linked if their bytes overlap, and
links are counted over the whole corpus, so that each link can be judged by how usual it is.

Groups come from fragments.  The fragment of a range of bytes has the tokens up to the
first common end (open head), the closed groups after it, and the tokens after the last
common end (open tail).  Neighbouring fragments are composed by closing the group between
a tail and a head.  This is associative, so a document of more than ``range_bytes`` is cut
into byte ranges, wherever they fall, which different tasks tokenize and a tree of shuffles
composes.  Each range is read from the word it begins in to the word it ends in.

Null and empty texts have no tokens, and neither have texts that a tokenizer changes, as
its tokens then stand for other bytes.  Repeated rows each get their result and are counted
each.  Columns other than the id and the text are left out.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from fleetcost.llm.common import filled, stored, text_slices

RANGE_BYTES = 1 << 16
# Fragments that one task composes at a time.
FAN = 8
# Words remembered by each Python worker, but none longer than this, and text bytes handled at once.
CACHE_SIZE = 100_000
LONG_WORD = 100
SLICE_BYTES = 2 << 20
# New words encoded as one text.
TOGETHER = 500

# A space between other text: no token of either tokenizer reaches over its left side.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")

COUNTS = "n_a long, n_b long, n_groups long, n_links long"
FRAGMENT = (f"row long, doc_id long, part int, known boolean, closed boolean, {COUNTS}, head_a array<int>, head_b array<int>, "
            "groups binary, tail_a array<int>, tail_b array<int>, pairs array<long>, counts array<long>")


def _bytes_of_signs() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: visible ones for themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level BPE vocabulary (a) and a SentencePiece model (b), with the tokens of words seen before."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        signs = _bytes_of_signs()
        parsed = json.loads(byte_level)
        special = {t["id"] for t in parsed["added_tokens"]}
        self.bytes_a = [b""] * (max([*parsed["model"]["vocab"].values(), *special]) + 1)
        for token, i in parsed["model"]["vocab"].items():
            self.bytes_a[i] = b"" if i in special else bytes(signs[c] for c in token)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.size_a, self.size_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.labels = pa.array([f"{i}{s}".encode() for i in ids for s in ",|;"], pa.large_binary())
        self.words_a: dict[str, bytes] = {}
        self.words_b: dict[str, bytes] = {}
        self.changed: set[str] = set()  # words whose tokens stand for other bytes

    def _learn(self, words: list[str]) -> None:
        """Encode new words; many go as one text where spaces are sure to part them."""
        plain = [w for w in words if w and w == w.strip()]
        groups = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)] + [[w] for w in words if not w or w != w.strip()]
        while groups:
            texts, again = [" ".join(g) for g in groups], []
            for group, text, a, b in zip(groups, texts, self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False),
                                         self.b.encode(texts, num_threads=1)):
                data = (" " + text).encode()
                same = b"".join(map(self.bytes_a.__getitem__, a.ids)) == data == b"".join(map(self.bytes_b.__getitem__, b))
                if not same and len(group) > 1:
                    again += [[w] for w in group]
                    continue
                if not same:
                    self.changed.add(group[0])
                ends = np.cumsum([len(w.encode()) + 1 for w in group])
                for known, ids, sizes in ((self.words_a, a.ids, self.size_a), (self.words_b, b, self.size_b)):
                    ids = np.array(ids, "<i4")
                    cuts = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends, side="right")).tolist()
                    packed = ids.tobytes()
                    known.update(zip(group, (packed[x:y] for x, y in zip([0, *cuts], cuts))))
            groups = again

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes], list[bool]]:
        """Ids of both tokenizers for a space and each text, and whether they stand for its bytes; if not, there are none."""
        split = [CUT.split(" " + t) if t else [] for t in texts]
        for words in split:
            if words:
                words[0] = words[0][1:]
        used = set().union(*split)
        if len(self.words_a) > CACHE_SIZE:
            self.words_a.clear(), self.words_b.clear(), self.changed.clear()
        self._learn([w for w in used if w not in self.words_a])
        known = [self.changed.isdisjoint(words) for words in split]
        a, b = ([b"".join(map(have.__getitem__, words)) if ok else b"" for words, ok in zip(split, known)]
                for have in (self.words_a, self.words_b))
        for word in [w for w in used if len(w) > LONG_WORD]:
            del self.words_a[word], self.words_b[word]
            self.changed.discard(word)
        return a, b, known


@functools.lru_cache(maxsize=2)
def load(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def _ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<i4")


class Groups:
    """The closed groups of tokens ``a`` and ``b`` that stand for the same bytes.

    ``ends`` are the bytes where a token ends, ``common`` tells where both do.  Between two neighbouring ends lies
    exactly one overlap, whose ids ``pairs`` has as one number.
    """

    def __init__(self, coder: Tokenizers, a: np.ndarray, b: np.ndarray):
        self.coder, self.a, self.b = coder, a, b
        ends_a, ends_b = np.cumsum(coder.size_a[a]), np.cumsum(coder.size_b[b])
        mark = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 0, np.uint8)
        mark[ends_a] = 1
        mark[ends_b] |= 2
        self.ends = np.flatnonzero(mark)
        self.of_a, self.of_b = (mark[self.ends] & 1).astype(bool), mark[self.ends] > 1
        self.common = self.of_a & self.of_b
        at_a, at_b = np.cumsum(self.of_a) - self.of_a, np.cumsum(self.of_b) - self.of_b
        self.pairs = a[at_a].astype(np.int64) * len(coder.size_b) + b[at_b]

    def text(self, documents_b: np.ndarray) -> list[bytes]:
        """Groups as ``a1,a2|b1;a3|b2,b3``, for documents that have so many of the b tokens up to their end."""
        group = np.cumsum(self.common) - self.common
        in_a, in_b = group[self.of_a], group[self.of_b]
        n = int(self.common.sum())
        upto_a, count_b = np.cumsum(np.bincount(in_a, minlength=n)), np.bincount(in_b, minlength=n)
        place_a = np.arange(len(self.a)) + (np.cumsum(count_b) - count_b)[in_a]
        place_b = np.arange(len(self.b)) + upto_a[in_b]
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[place_a] = self.a.astype(np.int64) * 3 + np.append(in_a[1:] != in_a[:-1], [True] * (len(in_a) > 0))
        codes[place_b] = self.b.astype(np.int64) * 3 + 2 * np.append(in_b[1:] != in_b[:-1], [True] * (len(in_b) > 0))
        signs = self.coder.labels.take(pa.array(codes))
        _, offsets, data = signs.buffers()
        if not len(codes):
            return [b""] * len(documents_b)
        offsets, data = np.frombuffer(offsets, np.int64), memoryview(data)
        ends = np.concatenate([[0], np.where(documents_b > 0, offsets[place_b[np.maximum(documents_b, 1) - 1] + 1], 0)]).tolist()
        return [bytes(data[x : max(x, y - 1)]) for x, y in zip(ends, ends[1:])]


Finish = Callable[[bytes], tuple]


def group_text(groups: bytes) -> tuple:
    return (groups.decode(),)


def _slice_row(rows: dict[str, list], made: list[tuple], schema: pa.Schema, pairs: np.ndarray, n_pairs: np.ndarray,
               counts: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for a slice of documents: its different pairs with their counts, and the documents with packed links to them."""
    unique, at = np.unique(pairs, return_inverse=True)
    document = np.repeat(np.arange(len(n_pairs)), n_pairs)
    key = document * max(1, len(unique)) + at
    if counts is None:
        key, counts = np.unique(key, return_counts=True)
    document, at = key // max(1, len(unique)), key % max(1, len(unique))
    total = np.zeros(len(unique), np.int64)
    np.add.at(total, at, counts)
    steps = np.diff(at.astype(np.uint32), prepend=np.uint32(0))
    packed = zstandard.ZstdCompressor(level=1).compress(steps.tobytes() + counts.astype(np.uint32).tobytes())
    values = [*rows.values(), np.bincount(document, minlength=len(n_pairs)), *zip(*made)]
    kinds = schema.field("docs").type.value_type
    docs = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, kinds)], fields=list(kinds))
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (pa.array(unique), pa.array(total), docs)]
    return pa.RecordBatch.from_arrays([lists[0], lists[1], pa.array([packed]), lists[2]], names=schema.names)


def _slice_type(made: T.StructType) -> T.StructType:
    doc = T.StructType([*T.StructType.fromDDL(f"doc_id long, {COUNTS}, linked long"), *made])
    return T.StructType([*T.StructType.fromDDL("pairs array<long>, counts array<long>, links binary"), T.StructField("docs", T.ArrayType(doc))])


def _short(docs: DataFrame, shared, finish: Finish, made: T.StructType) -> DataFrame:
    """Slice rows of documents that are one range each."""
    schema = to_arrow_schema(_slice_type(made))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(*shared.value)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            a, b, _ = coder.encode(filled(batch, "text").to_pylist())
            groups = Groups(coder, _ids(b"".join(a)), _ids(b"".join(b)))
            n_a, n_b = (np.array(list(map(len, x)), np.int64) // 4 for x in (a, b))
            sizes = np.concatenate([[0], np.cumsum(coder.size_b[groups.b])])[np.cumsum(n_b)]
            upto = np.searchsorted(groups.ends, sizes, side="right")
            n_links = np.diff(upto, prepend=0)
            n_groups = np.diff(np.concatenate([[0], np.cumsum(groups.common)])[upto], prepend=0)
            texts = groups.text(np.cumsum(n_b))
            columns = {"doc_id": batch.column("doc_id").to_pylist(), "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links}
            yield _slice_row(columns, list(map(finish, texts)), schema, groups.pairs, n_links)

    return docs.mapInArrow(run, _slice_type(made))


def cut_ranges(text: str, size: int) -> list[tuple[int, int, str]]:
    """Byte ranges of a space and the text: first and last byte within the words around the range, and those words."""
    words = CUT.split(" " + text)
    words[0] = words[0][1:]
    starts = np.cumsum([0, *(len(w.encode()) + 1 for w in words)])
    bounds = np.arange(0, starts[-1], size)
    first, kept = np.unique(np.searchsorted(starts, bounds, side="right") - 1, return_index=True)  # a range starts in a word of its own
    bounds = np.append(bounds[kept], starts[-1])
    last = np.searchsorted(starts, bounds[1:], side="left")
    return [(int(x - starts[i]), int(y - starts[i]), " ".join(words[i:j])) for i, j, x, y in zip(first, last, bounds, bounds[1:])]


def fragment(coder: Tokenizers, start: int, end: int, words: str) -> dict:
    """The fragment of the tokens that end after byte ``start`` and up to ``end`` of a space and ``words``."""
    a, b, known = coder.encode([words])
    a, b = _ids(a[0]), _ids(b[0])
    ends_a, ends_b = np.cumsum(coder.size_a[a]), np.cumsum(coder.size_b[b])
    a, ends_a = (x[(ends_a > start) & (ends_a <= end)] for x in (a, ends_a))
    b, ends_b = (x[(ends_b > start) & (ends_b <= end)] for x in (b, ends_b))
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    if not len(common):
        return {"known": known[0], "closed": False, "head_a": a, "head_b": b, "tail_a": a[:0], "tail_b": b[:0], **_closed(coder, a[:0], b[:0])}
    (i, k), (j, m) = (np.searchsorted(x, common[[0, -1]], side="right") for x in (ends_a, ends_b))
    return {"known": known[0], "closed": True, "head_a": a[:i], "head_b": b[:j], "tail_a": a[k:], "tail_b": b[m:],
            **_closed(coder, a[i:k], b[j:m])}


def _closed(coder: Tokenizers, a: np.ndarray, b: np.ndarray) -> dict:
    """Text, links and counts of closed groups."""
    groups = Groups(coder, a, b)
    pairs, counts = np.unique(groups.pairs, return_counts=True)
    return {"groups": groups.text(np.array([len(b)]))[0], "pairs": pairs, "counts": counts, "n_a": len(a), "n_b": len(b),
            "n_groups": int(groups.common.sum()), "n_links": len(groups.pairs)}


def _added(*parts: dict) -> dict:
    pairs, at = np.unique(np.concatenate([p["pairs"] for p in parts]), return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, at, np.concatenate([p["counts"] for p in parts]))
    return {"groups": b";".join(p["groups"] for p in parts if p["groups"]), "pairs": pairs, "counts": counts,
            **{n: sum(p[n] for p in parts) for n in ("n_a", "n_b", "n_groups", "n_links")}}


def compose(coder: Tokenizers, left: dict, right: dict) -> dict:
    """The fragment of two neighbouring ranges together."""
    known = left["known"] and right["known"]
    if not (left["closed"] and right["closed"]):
        one, other = ("tail", "head") if left["closed"] else ("head", "head")
        joined = {f"{one}_{x}": np.concatenate([left[f"{one}_{x}"], right[f"{other}_{x}"]]) for x in "ab"}
        base = left if left["closed"] else right
        return base | joined | {"known": known}
    if not known:
        return left | {"known": False}
    between = _closed(coder, *(np.concatenate([left[f"tail_{x}"], right[f"head_{x}"]]) for x in "ab"))
    return {"known": known, "closed": True, "head_a": left["head_a"], "head_b": left["head_b"], "tail_a": right["tail_a"],
            "tail_b": right["tail_b"], **_added(left, between, right)}


def _row(fragment: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([fragment[c.name]], c.type) for c in schema], schema=schema)


def _read(batch: pa.RecordBatch | pa.Table) -> list[dict]:
    kinds = {"head_a": "<i4", "head_b": "<i4", "tail_a": "<i4", "tail_b": "<i4", "pairs": "<i8", "counts": "<i8"}
    return [row | {c: np.array(row[c], k) for c, k in kinds.items()} for row in batch.to_pylist()]


def _long(docs: DataFrame, shared, finish: Finish, made: T.StructType, range_bytes: int) -> DataFrame | None:
    """Slice rows of documents of several ranges, or None if there are none."""
    schema, kinds = to_arrow_schema(_slice_type(made)), to_arrow_schema(T.StructType.fromDDL(FRAGMENT))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            rows = [(row, doc_id, part, *x) for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")))
                    for part, x in enumerate(cut_ranges(text, range_bytes))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()))],
                names=["row", "doc_id", "part", "start", "end", "words"])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(*shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                ids = {"row": r["row"], "doc_id": r["doc_id"], "part": r["part"]}
                yield _row(ids | fragment(coder, r["start"], r["end"], r["words"]), kinds)

    def merge(group: pa.Table) -> pa.Table:
        coder = load(*shared.value)
        parts = sorted(_read(group), key=lambda f: f["part"])
        whole = functools.reduce(functools.partial(compose, coder), parts)
        ids = {"row": parts[0]["row"], "doc_id": parts[0]["doc_id"], "part": parts[0]["part"] // FAN}
        return pa.Table.from_batches([_row(whole | ids, kinds)])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(*shared.value)
        for batch in batches:
            for f in _read(batch):
                nothing = _closed(coder, f["head_a"][:0], f["head_b"][:0])
                f |= _added(_closed(coder, f["head_a"], f["head_b"]), f) if f["known"] else nothing
                yield _slice_row({c: [f[c]] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}, [finish(f["groups"])], schema,
                                 f["pairs"], np.array([len(f["pairs"])]), f["counts"])

    rows = docs.withColumn("row", F.monotonically_increasing_id())
    ranges = stored(rows.mapInArrow(cut, "row long, doc_id long, part int, start long, end long, words string"), "alignment-ranges")
    last = ranges.agg(F.max("part")).first()[0]
    if last is None:
        return None
    fragments = ranges.repartition("row", "part").mapInArrow(tokenize, FRAGMENT)
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN).alias("node")).applyInArrow(merge, FRAGMENT)
        last //= FAN
    return stored(fragments, "alignment-fragments").mapInArrow(close, _slice_type(made))  # one Python worker for each task


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, finish: Finish = group_text, columns: str = "groups string",
          doc_id: str = "doc_id", text: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Per row of ``docs``: id, numbers of tokens, groups and links, and how usual the links are over all of ``docs``.

    ``count_sum`` adds up how often each link's pair of ids is linked, ``n_best`` counts the links whose pair is the
    most frequent one of its b id.  ``finish`` makes ``columns`` from the groups, by default their text.
    """
    with open(byte_level_path, encoding="utf-8") as f, open(pieces_path, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    made = T.StructType.fromDDL(columns)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    rows, more = _short(docs.where(~is_long), shared, finish, made), _long(docs.where(is_long), shared, finish, made, range_bytes)
    slices = stored((rows.union(more) if more else rows).withColumn("slice", F.monotonically_increasing_id()), "alignment-slices")

    width = F.lit(load(*shared.value).b.get_piece_size())
    counts = stored(slices.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x")).groupBy(F.col("x.pairs").alias("pair"))
                    .agg(F.sum("x.counts").alias("n")), "alignment-counts").withColumn("b", F.col("pair") % width)
    judged = counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b").select(
        "pair", F.when(F.col("n") == F.col("most"), -F.col("n")).otherwise(F.col("n")).alias("n"))  # the most frequent are negative
    found = (slices.select("slice", F.posexplode("pairs").alias("at", "pair")).join(judged, "pair")
             .groupBy("slice").agg(F.collect_list(F.struct("at", "n")).alias("found")))
    out = T.StructType([*T.StructType.fromDDL(f"doc_id long, {COUNTS}, n_best long, count_sum long"), *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                docs = pa.Table.from_struct_array(pa.array(batch.column("docs")[i].values)) if len(batch.column("docs")[i]) else None
                if docs is None:
                    continue
                values = np.zeros(0, np.int64)
                if batch.column("found")[i].is_valid:
                    pairs = batch.column("found")[i].values
                    values = np.zeros(len(pairs), np.int64)
                    values[pairs.field("at").to_numpy()] = pairs.field("n").to_numpy()
                steps, times = np.frombuffer(unpack(batch.column("links")[i].as_py()), np.uint32).reshape(2, -1)
                value, times = values[np.cumsum(steps, dtype=np.uint32)], times.astype(np.int64)
                upto = np.cumsum(docs.column("linked").to_numpy())
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[upto], prepend=0) for x in (times * (value < 0), times * np.abs(value))]
                arrays = {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
                yield from pa.table([arrays[f.name] if f.name in arrays else docs.column(f.name) for f in out], names=out.names).to_batches()

    return slices.select("slice", "docs", "links").join(found, "slice", "left").mapInArrow(run, out)

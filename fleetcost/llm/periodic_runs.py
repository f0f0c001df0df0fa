"""Stretches of a text in which the same words come again and again.

A run is a stretch of words with smallest period q, at least ``REPEATS`` times as long and
``MIN_WORDS`` words or more, that can't be extended.  Runs may overlap and nest.

Every suffix of a text starts as a class of its own.  Suffixes are sorted by their words, and
neighbours are united in the order of the words they share, most first.  A class keeps its
positions in order.  When two classes that share L words unite, positions of both may become neighbours;
if they lie d apart, the text repeats with period d for d + L words.  No position of
the class lies between them, so d is the smallest period, and each run turns up once, at its start.

Only texts in which some words repeat within a short distance are sorted.  A text is handled in one
piece, with about 8 bytes for each word and doubling of the longest repetition.  Null and
empty texts have no words and no runs.  Repeated rows each get their result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetcost.llm.common import filled, text_slices

MIN_WORDS = 6
REPEATS = 4
# Words that two suffixes share at least at the start of a run.
LEAST_SHARED = MIN_WORDS - 1

Run = tuple[int, int, int]


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``words`` in order, and how many words each shares with the one before it."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.append(True, words[order[1:]] != words[order[:-1]])
    rank = np.empty(n + 1, np.int32)
    rank[order], rank[n] = np.maximum.accumulate(np.where(new, np.arange(n), 0)), -1
    levels = [rank]  # ranks by the first 1, 2, 4 ... words
    while not new.all():
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = np.flatnonzero(tied)
        at = order[slots]
        key = rank[at].astype(np.int64) * (n + 1) + rank[np.minimum(at + (1 << (len(levels) - 1)), n)] + 1
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[slots], new[slots] = at, np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(new[slots], slots, 0))
        levels.append(rank)
    one, other = order[1:].copy(), order[:-1].copy()
    for k in reversed(range(len(levels))):
        same = levels[k][one] == levels[k][other]
        one[same] += 1 << k
        other[same] += 1 << k
    return order, np.append(0, one - order[1:])


def find_runs(words: np.ndarray) -> list[Run]:
    """Start, length and period of every run."""
    order, shared = sorted_suffixes(words)
    edges = np.flatnonzero(shared >= LEAST_SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent = {int(s): int(s) for s in np.union1d(edges, edges - 1)}
    members = {s: [p] for s, p in zip(parent, order[list(parent)].tolist())} if parent else {}
    text, runs = words.tolist(), []

    def root(s: int) -> int:
        while parent[s] != s:
            parent[s] = s = parent[parent[s]]
        return s

    for slot, common in zip(edges.tolist(), shared[edges].tolist()):
        large, small = root(slot - 1), root(slot)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        moved, positions = members.pop(small), members[large]
        for p in moved:
            insort(positions, p)
        own = set(moved)
        for p in moved:
            at = bisect_left(positions, p)
            for i, j in ((at - 1, at), (at, at + 1)):
                if i < 0 or j == len(positions) or (positions[i] in own and positions[j] in own):
                    continue
                a, b = positions[i], positions[j]
                if (REPEATS - 1) * (b - a) <= common and common + b - a >= MIN_WORDS and (a == 0 or text[a - 1] != text[b - 1]):
                    runs.append((a, common + b - a, b - a))
    return runs


def _may_repeat(words: np.ndarray) -> np.ndarray:
    """Which places start ``LEAST_SHARED`` words that came before; other words may pass as the same, none are missed."""
    n = len(words) - LEAST_SHARED + 1
    if n < 2:
        return np.zeros(0, np.int64)
    key = np.zeros(n, np.uint64)
    for k in range(LEAST_SHARED):
        key = (key ^ words[k : n + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    return order[1:][key[order[1:]] == key[order[:-1]]]


def runs_of(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs in the words of each text, by start and period."""
    sizes = np.array(list(map(len, texts)), np.int64)
    ends = np.cumsum(sizes)
    number = {w: i for i, w in enumerate(set().union(*texts))}
    words = np.fromiter((number[w] for t in texts for w in t), np.int64, int(ends[-1]) if len(ends) else 0)
    words += np.repeat(np.arange(len(texts)), sizes) * (len(number) + 1)  # texts have no word in common
    out: list[list[Run]] = [[] for _ in texts]
    for i in np.unique(np.searchsorted(ends, _may_repeat(words), side="right")).tolist():
        out[i] = sorted(find_runs(words[ends[i] - sizes[i] : ends[i]]), key=lambda r: (r[0], r[2]))
    return out


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


Finish = Callable[[list[bytes], list[Run]], tuple]


def runs_and_text(words: list[bytes], runs: list[Run]) -> tuple:
    """The runs, and the words that stay joined by a space."""
    return [dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(collapsed(words, runs)).decode()


def detect(docs: DataFrame, finish: Finish = runs_and_text,
           columns: str = "runs array<struct<start: long, length: long, period: long>>, collapsed string",
           text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``columns`` that ``finish`` makes from each text's words and runs.

    A column of ``docs`` named like a new one is replaced.
    """
    new = T.StructType.fromDDL(columns)
    kinds = [f.type for f in to_arrow_schema(new)]
    kept = [f for f in docs.schema if f.name.lower() not in {text.lower(), *(c.name.lower() for c in new)}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts = [t.encode().split() for t in filled(batch, text).to_pylist()]  # of bytes: splits at ASCII white space only
            made = list(zip(*map(finish, texts, runs_of(texts))))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *map(pa.array, made, kinds)], names=[f.name for f in [*kept, *new]])

    return docs.select(*(f"`{f.name}`" for f in kept), text).mapInArrow(run, T.StructType([*kept, *new]))

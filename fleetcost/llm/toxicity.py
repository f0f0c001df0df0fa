"""Toxicity scores from a linear classifier on character n-grams.

A text's features are the hashed n-grams that occur in it, each weighted by its
naive Bayes log-count ratio: how much more often toxic texts have it than others.
A logistic regression is fitted on these features.  Learning uses a bounded sample,
``SAMPLE_ROWS`` labelled texts of each class taken by a hash of their ids; scoring
reads every text whole.

Null and empty texts have no n-grams and get the score of the bias alone.  Repeated
rows get equal scores.  With labels of one class or none, every score is that
class's share of toxic texts, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.llm.common import filled, text_slices

LENGTHS = (3, 4, 5)
BITS = 18
SAMPLE_ROWS = 1500
LEAST_SHARE = 0.03
LEAST_RATIO = 1.0
STEPS = 80
PENALTY = 1e-4


def ngram_hashes(data: np.ndarray, longest: int, bits: int = BITS) -> list[np.ndarray]:
    """For each length from 1: the hash of the bytes that end at each position (of what there is, near the start)."""
    code = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    state, out = np.zeros(len(data), np.uint32), []
    for _ in range(longest):
        state = np.concatenate([np.zeros(1, np.uint32), state[:-1]])  # the shorter gram before each byte
        state = (state ^ code) * np.uint32(0x85EBCA6B)
        state ^= state >> np.uint32(15)
        out.append(state >> np.uint32(32 - bits))
    return out


def occurring(texts: list[str], used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a text's number and an n-gram hash in it, of the hashes that are ``used``."""
    coded = [f" {t.lower()} ".encode() if t else b"" for t in texts]
    sizes = np.array(list(map(len, coded)), np.int64)
    grams = ngram_hashes(np.frombuffer(b"".join(coded), np.uint8), max(LENGTHS))
    starts, pairs = np.cumsum(sizes) - sizes, []
    for n in LENGTHS:
        at = np.flatnonzero(used[grams[n - 1]])
        row = np.searchsorted(starts, at, side="right") - 1
        inside = at - starts[row] >= n - 1
        pairs.append(row[inside] << BITS | grams[n - 1][at[inside]])
    found = np.unique(np.concatenate(pairs))
    return found >> BITS, found & (1 << BITS) - 1


def fit(rows: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each n-gram hash, and the bias, of a logistic regression on ratio-scaled features.

    N-grams in one text only or in fewer than ``LEAST_SHARE`` of the smaller class's number of texts, and those about as
    frequent in both classes, have no weight.
    """
    size, y = 1 << BITS, toxic.astype(float)
    if y.min(initial=1) == y.max(initial=0) or not len(y):
        return np.zeros(size), 30.0 if len(y) and y[0] else -30.0
    at = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    counts = [1 + np.bincount(at[y[row] == k], minlength=size) for k in (0, 1)]
    ratio = np.log(counts[1] / (y.sum() + 2)) - np.log(counts[0] / ((1 - y).sum() + 2))
    ratio[(counts[0] + counts[1] - 2 < max(2, LEAST_SHARE * min(y.sum(), (1 - y).sum()))) | (np.abs(ratio) < LEAST_RATIO)] = 0
    row, at = row[ratio[at] != 0], at[ratio[at] != 0]
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    value, w, b = ratio[at], np.zeros(size), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):  # Adam
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[at] * value, len(rows)) + b, -30, 30)))
        error = (p - y) * share
        slope = np.append(np.bincount(at, value * error[row], size) + PENALTY * w, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.02 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w * ratio, float(b)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``; other columns aren't read."""
    chosen = None
    for toxic in (0, 1):
        some = labels.where(F.col("toxic") == toxic).select("doc_id", F.lit(toxic).alias("toxic")).distinct()
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
        chosen = some if chosen is None else chosen.union(some)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, gram = occurring(filled(batch, "text").to_pylist(), np.ones(1 << BITS, bool))
            cuts = np.searchsorted(row, np.arange(len(batch) + 1))
            found = [gram[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.binary())],
                                             names=["doc_id", "toxic", "grams"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 2 * SAMPLE_ROWS ids
    sample = texts.select("doc_id", "toxic", "text").mapInArrow(run, "doc_id long, toxic int, grams binary")
    rows = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "grams").limit(2 * SAMPLE_ROWS).collect()
    return fit([np.frombuffer(r.grams, np.int32) for r in rows], np.array([r.toxic for r in rows]))


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` without the text, with the probability that it is toxic; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))
    kept = [f for f in docs.schema if f.name.lower() not in {text.lower(), name.lower()}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in text_slices(batches, text):
            row, gram = occurring(filled(batch, text).to_pylist(), weights != 0)
            sums = np.bincount(row, weights[gram], len(batch)) + bias
            scores = pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), scores], names=[*(f.name for f in kept), name])

    return docs.select(*(f"`{f.name}`" for f in kept), text).mapInArrow(run, T.StructType([*kept, T.StructField(name, T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))

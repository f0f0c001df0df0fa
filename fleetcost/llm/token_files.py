"""Token ids in compressed files that give fast access to single documents.

The ids of each document are serialized as little-endian integers, of 16 bits if
the vocabulary allows, and compressed alone, with a zstandard dictionary trained on
the serialized ids of a bounded sample.  A file is a Parquet table of blocks.  Each block
has the frames of consecutive documents in a row as ``payload``, and an index: ``doc_ids``,
``ends`` of the frames in the payload, ``tokens`` of each document, and ``first_token``,
the number of tokens before the block in its shard.  ``dictionary`` is the hash of
the dictionary, which lies beside the blocks.  A reader finds a document in the
index and unpacks its frame only.

Documents are written in ascending order of id, null first, and shards by rising
ranges of ids.  Rows of equal id follow each other by a hash of the text.
Null and empty texts have just the end id.
"""

from __future__ import annotations

import functools
import hashlib
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcost.llm.common import filled, text_slices

SAMPLE_ROWS = 500
SHORT_BYTES = 20_000
DICTIONARY_BYTES = 32 << 10
CACHE_SIZE = 1_500_000

# ASCII signs; the tokenizer separates them from a letter or number before them. "<|" may open a special token.
SIGNS = string.punctuation.encode()

BLOCKS = ("shard int, first_token long, dictionary string, doc_ids array<long>, tokens array<int>, ends array<int>, "
          "payload binary")


class WordCoder:
    """Encodes texts word by word, and remembers the words.

    For vocabularies whose tokenizer folds case, drops white space and never joins what it separates.
    """

    def __init__(self, tokenizer: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; one that ends in signs after a letter or number is put together from two parts."""
        parts = {w: (stem, w[len(stem) :]) for w in words
                 if len(stem := w.rstrip(SIGNS)) < len(w) and stem.decode()[-1:].isalnum() and b"<|" not in w}
        alone = (words - parts.keys()).union(*parts.values()).difference(self.known)
        for word, found in zip(alone, self.tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.kind).tobytes()
        self.known.update({w: self.known[stem] + self.known[signs] for w, (stem, signs) in parts.items()})

    @staticmethod
    def _words(text: bytes) -> list[bytes]:
        """The words of a text in lower case, except those that may hold a special token, which is known by its case.

        Methods of bytes fold and split ASCII only.
        """
        if b"<|" not in text:
            return text.lower().split()
        return [w if b"<|" in w else w.lower() for w in text.split()]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The serialized ids of each text, with the end id."""
        split = [self._words(t.encode()) for t in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHE_SIZE:
            self.known.clear()
            new = words
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]


@functools.lru_cache(maxsize=2)
def coder(tokenizer: str, end_id: int) -> WordCoder:
    return WordCoder(tokenizer, end_id)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary from short documents, those with the ``SAMPLE_ROWS`` smallest id hashes, or none if they are too few."""
    short = docs.where(F.octet_length("text") <= SHORT_BYTES)
    chosen = short.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    sample = short.join(F.broadcast(chosen), "doc_id").limit(2 * SAMPLE_ROWS)
    ids = coder(tokenizer, end_id).encode([r.text or "" for r in sample.collect()])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of ``docs`` to a new folder ``path``: ``blocks`` and ``dictionary``."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    words = train_dictionary(docs, tokenizer, end_id)
    name = hashlib.sha256(words).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer, words))
    spark.createDataFrame([(name, words)], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, content = shared.value
        encoder = coder(own, end_id)
        pack = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(content) if content else None).compress
        first = 0
        for batch in text_slices(batches, "text"):
            ids = encoder.encode(filled(batch, "text").to_pylist())
            frames = list(map(pack, ids))
            tokens = [len(x) // encoder.kind.itemsize for x in ids]
            yield pa.RecordBatch.from_arrays([
                batch.column("shard").slice(0, 1), pa.array([first]), pa.array([name]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([tokens], pa.list_(pa.int32())), pa.array([np.cumsum(list(map(len, frames))).tolist()], pa.list_(pa.int32())),
                pa.array([b"".join(frames)]),
            ], names=["shard", "first_token", "dictionary", "doc_ids", "tokens", "ends", "payload"])
            first += sum(tokens)

    key = F.xxhash64("text")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.withColumn("key", key).repartitionByRange(shards, "doc_id", "key").sortWithinPartitions("doc_id", "key")
    ranges.select("doc_id", "text", F.spark_partition_id().alias("shard")).mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, object]:
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    name, content = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(content).hexdigest() != name:
        raise ValueError("the dictionary is damaged")
    return blocks, spark.sparkContext.broadcast((name, bytes(content)))


def read_checksums(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` of each document in the files.

    ``wide`` tells that ids are stored with 32 bits.
    """
    blocks, shared = _open(spark, path)
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda n, t: n + t)).alias("n")).collect()
    before, starts = 0, {}
    for shard, n in sorted(totals):  # one row for each shard
        starts[shard] = before
        before += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, content = shared.value
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None).decompress
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary"] != name:
                    raise ValueError("a block was written with another dictionary")
                ends, payload = block["ends"], block["payload"]
                ids = [np.frombuffer(unpack(payload[a:b]), "<u4" if wide else "<u2") for a, b in zip([0, *ends], ends)]
                sizes = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(starts[block["shard"]] + block["first_token"] + np.cumsum(sizes) - sizes), pa.array(sizes),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int], wide: bool = False) -> dict[int, list[int]]:
    """The ids of a few documents; blocks without them aren't unpacked, and of the others only their frames."""
    blocks, shared = _open(spark, path)
    content = shared.value[1]
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None).decompress
    entries = F.arrays_zip("doc_ids", "ends", F.concat(F.array(F.lit(0)), F.slice("ends", 1, F.size("ends") - 1)).alias("begin"))
    found = blocks.select("payload", F.explode(F.filter(entries, lambda e: e["doc_ids"].isin(doc_ids))).alias("e"))
    frames = found.select("e.doc_ids", F.expr("substring(payload, e.begin + 1, e.ends - e.begin)").alias("frame"))
    return {i: np.frombuffer(unpack(bytes(x)), "<u4" if wide else "<u2").tolist() for i, x in frames.collect()}

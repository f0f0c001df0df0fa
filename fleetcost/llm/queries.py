"""Jobs of the text operators over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm import (byte_bpe, decontamination, html_text, quality_rules, sharding, simhash, substring_dedup,
                           suffix_dedup, token_alignment, token_files, toxicity, url_filter)
from fleetcost.session import new_work_dir

# Which sites to crawl: host and start of the path, with the verdict.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _token_digests(coder: byte_bpe.ByteBPE, ids: np.ndarray, offsets: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
    digits = list(map(str, ids.tolist()))
    spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
    return {
        "n_tokens": pa.array(np.diff(offsets)),
        "ids_sha256": pa.array([hashlib.sha256(",".join(digits[a:b]).encode()).hexdigest() for a, b in spans]),
        "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in coder.decode(ids, offsets, ends)]),
    }


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and return digests of the ids and the decoded bytes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), finish=_token_digests,
                                     columns="n_tokens long, ids_sha256 string, decoded_sha256 string")


def _kept_digest(_: str, kept: list[bytes], n_words: int) -> tuple:
    return n_words, n_words - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the others."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, _kept_digest, "n_words long, n_removed long, kept_sha256 string")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions in every document, and whether it passes the quality rules."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and whether they are too many."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files, read them back, and return places and checksums."""
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_checksums(spark, path)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more joined."""
    return sharding.place(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl every page, by the first rule that fits its URL or else by its characters."""
    return url_filter.judge(table(spark, tables_dir, "pages"), URL_RULES)


def _groups_digest(groups: bytes) -> tuple:
    return (hashlib.sha256(groups).hexdigest() if groups else "",)


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are in the corpus."""
    return token_alignment.align(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                 tokenizer_file("piece_bpe_32k.model"), _groups_digest, "groups_sha256 string").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _span_digest(data: bytes, spans: list[tuple[int, int]]) -> tuple:
    return (len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(suffix_dedup.kept_bytes(data, spans)).hexdigest())


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, how many of them lie in long strings that occur elsewhere, and a digest of the others."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs, _span_digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")

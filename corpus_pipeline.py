"""Clean a corpus for training: quality, near duplicates, repeated passages, benchmark passages, then tokens.

Every stage is a function ``(spark, docs, tables_dir) -> DataFrame`` over all rows
that the stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm import byte_bpe, decontamination, quality_rules, simhash, substring_dedup
from fleetcost.llm.common import stored
from fleetcost.llm.queries import table, tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return simhash.one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts."""
    return substring_dedup.remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents contaminated by benchmark items."""
    return decontamination.without_contaminated(docs, table(spark, tables_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: token ids, and the end of each token in the text's bytes."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality),
    ("simhash_near_dedup", near_duplicates),
    ("substring_dedup", repeated_passages),
    ("benchmark_decontamination", benchmark_passages),
    ("byte_bpe", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next one."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs

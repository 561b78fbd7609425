"""A training corpus from raw documents, in five stages.

Toxic documents go, repeated passages and near-duplicate documents are reduced to one copy,
sources are mixed to their target weights, and texts become tokens. Every stage takes all that
the one before it kept. Its result is stored as Parquet and read again, so a lost executor costs
no more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid.llm import byte_bpe, mixing, near_duplicates, repeated_lines, toxicity
from hydrogrid.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier chain, fitted on the folder's labels, doesn't find toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages; those that held nothing else go."""
    found = repeated_lines.without_repeated_lines(docs)
    return found.where((F.col("text") != "") | F.isnull("text") | (F.size("removed_lines") == 0)) \
        .select(*[_length() if c == "n_chars" else c for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, or parts of them, once or several times, so that sources have their target weights."""
    return mixing.mixed_documents(docs).select(*[_length() if c == "n_chars" else c for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with tokens in place of text."""
    return byte_bpe.encode(docs, byte_bpe.Vocabulary.load())


def _length():
    return F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; results lie under the session's checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Queries that apply each operator to the whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid.llm import byte_bpe, lexical_search, main_text, mixing, near_duplicates, neighbours, piece_bpe, repeated_lines, secrets, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class, its number of similar texts and of exact copies."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents")).drop("text_key")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated passages, and the lines taken out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_lines(docs)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of good quality and of toxicity, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    chain = toxicity.fit_chain(docs, _table(spark, folder, "labels"))
    return toxicity.category_probabilities(docs, chain) \
        .select("doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("toxic_probability"),
                F.col("quality").alias("quality_probability"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its tokens and of the text they decode to."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"), byte_bpe.Vocabulary.load())


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that score highest for the terms of every benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The same for the tokens of a SentencePiece vocabulary."""
    return piece_bpe.round_trip(_table(spark, folder, "documents"), piece_bpe.Vocabulary.load())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_plan(_table(spark, folder, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "parts")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    base = ("assign", "access", "hex")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
                        F.sha2(secrets.listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth id."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "id % 20 = 0")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.main_texts(_table(spark, folder, "pages").select("page_id", "url", "html")) \
        .withColumn("n_chars", F.char_length("text").cast("bigint"))

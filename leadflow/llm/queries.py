"""The corpus jobs over stored tables: each takes a session and the folder of the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.contamination import find_passages
from leadflow.llm.frames import show_library
from leadflow.llm.language import detect_language, fit_languages
from leadflow.llm.licenses import scan_licenses
from leadflow.llm.mixing import mix_sources
from leadflow.llm.near_duplicates import near_duplicates
from leadflow.llm.quality import fit_quality, score_quality
from leadflow.llm.repeated_passages import remove_repeated_passages
from leadflow.llm.sharding import assign_shards
from leadflow.llm.source_divergence import compare_sources
from leadflow.llm.token_counts import count_tokens
from leadflow.llm.token_ids import decode_ids, encode_texts
from leadflow.llm.vector_search import nearest_vectors


# One document in four is never learnt from, so that results on it show a classifier's accuracy.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"
GOOD_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    show_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth of ``embeddings`` (by id), the five others with the largest inner product."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies among ``documents`` by two-word shingles and mark the one of each group to keep."""
    return near_duplicates(_table(spark, folder, "documents"), words_per_shingle=2, percent=80)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each of ``documents`` the passages of 50 words and more that an earlier one holds; the kept text as a digest."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every one of ``documents`` for quality, as learnt from ``labels``."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels").where(~F.expr(HELD_OUT)))
    scored = score_quality(docs, model)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every one of ``documents`` from its text."""
    docs = _table(spark, folder, "documents")
    found = detect_language(docs, fit_languages(docs.where(~F.expr(HELD_OUT))))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every one of ``documents`` and mark those over 4,096.

    The vocabulary ``piece_bpe_32k.model`` is read from the folder in ``TOKENIZER_DIR``.
    """
    return count_tokens(_table(spark, folder, "documents"), _vocabulary(), limit=4096)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every one of ``documents`` and decode it again; ids and text as digests, to compare with other encoders.

    The vocabulary is that of ``document_tokens``.
    """
    ids = encode_texts(_table(spark, folder, "documents"), _vocabulary())
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    digests = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, _vocabulary()).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of each language of ``documents`` by the words they use, and name those typical of each."""
    return compare_sources(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``benchmark`` that one of ``documents`` holds, with up to 5% of its characters or three of its words changed."""
    return find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal ``documents`` to shards of at most 64 MiB of text."""
    sharded = assign_shards(_table(spark, folder, "documents"), max_bytes=64 << 20)
    return sharded.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of ``documents`` as evenly as no more than two passes over any of them allow."""
    return mix_sources(_table(spark, folder, "documents"), max_repeats=2.0).select("doc_id", "source", "pass", "block", "place")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license notices of every one of ``documents``."""
    return scan_licenses(_table(spark, folder, "documents"))

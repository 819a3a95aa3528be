"""The operators applied to a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import (
    exact_search, language_model, line_chunks, mixing, near_duplicates, nearest, packing, token_files, toxicity,
    vector_duplicates, whitening,
)
from basketlens.llm.grid_vectors import grid_vectors
from basketlens.llm.tokens import tokenizer_path
from basketlens.operators.common import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, less the passages of lines that an earlier document has."""
    return line_chunks.without_repeated_lines(_table(spark, folder, "documents"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as files of token ids and give each document's place and digest in them."""
    target = run_folder(spark, "token-ids")
    files = token_files.write_token_files(_table(spark, folder, "documents"), target,
                                          tokenizer_path("byte_bpe_50k.json"), end=2)
    return token_files.read_token_digests(spark, target, files)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of sources near their target weights takes of each document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vector_duplicates.vector_duplicates(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the word model and under word frequencies."""
    return language_model.language_scores(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, each scaled to variance 1."""
    return whitening.whitened(grid_vectors(_table(spark, folder, "embeddings"), 64))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product with every fiftieth embedding, without error."""
    return exact_search.largest_products(grid_vectors(_table(spark, folder, "embeddings"), 256), "vec_id % 50 = 0")

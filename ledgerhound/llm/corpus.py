"""Readers for the corpus Parquet tables."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain-text documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")

"""Readers and row keys for the corpus tables, each stored as ``NAME.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id`` and 0/1 ``quality`` and ``toxic`` flags."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def content_hash(*columns: str) -> Column:
    """Hash the given columns to 128 bits, enough to make collisions negligible at scale."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and a ``row`` struct that avoids name collisions in joins."""
    keyed = docs.select(document_key(), F.struct("*").alias("row"))
    # Match the nullable fields of stored keys; otherwise a join would add a cast and a shuffle.
    return keyed.withColumn(
        "key", F.col("key").cast(keyed.schema["key"].dataType.toNullable())
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text with null as empty and invalid UTF-8 bytes as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def utf8(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty.

    ``bytes.split`` splits on exactly the ASCII whitespace that delimits words in this package.
    """
    return text_or_empty(column).cast("binary")


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )

"""Queries that run the corpus operators on full tables, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import (
    embedding_dedup,
    language_id,
    mixing,
    packing,
    sharding,
    simhash,
    substrings,
    token_counts,
)
from playlake.llm.tables import read_documents, read_embeddings, read_labels
from playlake.sources import storage

CONTEXT_TOKENS = 2048

# Mostly clean text, with enough low-quality and toxic text for a model to learn to recognize it.
DOMAIN_SHARES = {"clean": 0.90, "low_quality": 0.06, "toxic": 0.04}

# DuckDB equivalent of ``repeated_passages`` that compares all word windows directly.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), starts AS (
    SELECT row_no, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS run
    FROM texts
), covered AS (
    SELECT DISTINCT row_no, unnest(range(start, start + 35)) AS place
    FROM (FROM starts QUALIFY count(*) OVER (PARTITION BY run) > 1)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN covered USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""

# DuckDB equivalent of ``embedding_duplicates`` that compares all pairs by brute force.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b
      ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
), links AS (
    FROM pairs WHERE cosine >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, other FROM links JOIN reached ON partner = reached.vec_id
    WHERE other < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and whether it is kept."""
    return embedding_dedup.find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain probabilities and its sampling rate for the target mixture."""
    rates = mixing.compute_mixing_rates(
        read_documents(spark, data_dir),
        labelled_domains(spark, data_dir),
        DOMAIN_SHARES,
    )
    probabilities = [
        F.col("posterior")[domain].alias(f"p_{domain}") for domain in DOMAIN_SHARES
    ]
    return rates.select("doc_id", "n_tokens", *probabilities, "rate", "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in training sequences of 512 to 8,192 words."""
    return packing.pack_documents(read_documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit in the context window."""
    prefix_length = token_counts.longest_prefix("prefix_table", F.lit(CONTEXT_TOKENS))
    return token_counts.count_tokens(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        prefix_length.alias("chars_within_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
    model = language_id.fit_language_classifier(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    return substrings.remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB and return the shard assignments."""
    sharded_docs = sharding.assign_shards(read_documents(spark, data_dir))
    written = sharding.write_shards(
        sharded_docs, f"{storage.create_work_dir(spark, 'corpus')}/shards"
    )
    return written.select("doc_id", "shard", "depth", "n_bytes")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each labelled document's ``domain``, which is null if a required label is missing."""
    domain = """CASE WHEN toxic = 1 THEN 'toxic'
                     WHEN toxic = 0 AND quality = 0 THEN 'low_quality'
                     WHEN toxic = 0 AND quality = 1 THEN 'clean' END AS domain"""
    return read_labels(spark, data_dir).selectExpr("doc_id", domain)

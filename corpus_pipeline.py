"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage's output is materialized to shared storage and read back by the next, so losing an
executor only requires recomputing its partitions for one stage. Every stage processes texts of any
length without truncation and returns an empty DataFrame for empty input. The first four stages pass
through any extra columns, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import language_id, mixing, packing, secret_scan, simhash
from playlake.llm.queries import DOMAIN_SHARES, labelled_domains
from playlake.llm.steps import materialize
from playlake.llm.tables import read_documents
from playlake.session import get_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its language and drop those whose language cannot be identified.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` is filled in.
    """
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_classifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping the document with the lowest id in each cluster.

    Null ids sort last, duplicate rows are reduced to one, and null and empty texts form a single
    cluster.
    """
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders. Keep all rows; leave null or empty texts unchanged."""
    return secret_scan.mask_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target shares of clean, poor and toxic text.

    If clean text is below its target share, no document classified as clean is dropped. Null and
    empty texts are dropped, and duplicate rows are sampled identically.
    """
    domains = labelled_domains(spark, sf_dir)
    rates = mixing.compute_mixing_rates(docs, domains, DOMAIN_SHARES, keep_scarce=True)
    return mixing.apply_mixture(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every copy of each document into sequences. Null and empty texts use no capacity."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("mixing", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables, and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )

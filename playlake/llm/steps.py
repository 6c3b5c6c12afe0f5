"""Materialize an operator's intermediate results as tables on shared storage.

A materialized table survives executor loss, has a known size, and supports column pruning.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame

from playlake.operators import skew
from playlake.sources import storage
from playlake.sources.lake import write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_metrics(
    df: DataFrame, label: str, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write an intermediate table and return it with its row count (``rows``) and other metrics.

    Upstream shuffle files are not needed after the write, so eager shuffle cleanup is enabled.
    An operator's peak disk usage is then that of its largest step, not the sum of all steps.
    """
    spark = df.sparkSession
    path = storage.create_work_dir(spark, label)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        metrics = write_table(df, path, tallies=metric_exprs)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path), metrics


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to an intermediate table and read it back."""
    return materialize_with_metrics(df, label)[0]


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table with one row per key, salting hot keys."""
    return skew.look_up(df, lookup_df, [key], skew.find_crowded(df, [key]), how)

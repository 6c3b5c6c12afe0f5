"""Utilities for detecting skewed keys and handling them in groupings and joins.

A placeholder game id or the name shared by all guest teams can account for a large share of a
table. Aggregations tolerate this because of partial aggregation before the shuffle.
Windows and joins do not, so they call ``find_crowded`` first and split the skewed keys it returns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.frames import join_null_safe
from playlake.sources import storage

MAX_GROUP_ROWS_SETTING = "spark.playlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Broadcast threshold for narrow lookup tables (a key and a few numeric columns).
MAX_BROADCAST_ROWS = 100_000

# Target rows per task when sorting or grouping plays.
TASK_ROWS = 250_000

_MAX_BLOCKS = 100_000
_LOW_CARDINALITY_THRESHOLD = 10_000


def group_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key (``spark.playlake.maxGroupRows``)."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the partition count needed for about ``group_rows`` rows per partition."""
    return max(1, min(math.ceil(rows / group_rows(spark)), _MAX_BLOCKS))


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int, in_order: bool = False
) -> DataFrame:
    """Hash- or range-partition ``row_count`` rows by key, targeting ``TASK_ROWS`` per task.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, but sorts and hash tables
    need far more memory. AQE may therefore coalesce partitions only if all rows fit in one task.
    """
    repartition = rows.repartitionByRange if in_order else rows.repartition
    if row_count <= TASK_ROWS:
        return repartition(*key)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return repartition(
        max(cores, min(math.ceil(row_count / TASK_ROWS), _MAX_BLOCKS)), *key
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint and count a lookup table, adding a broadcast hint if it is small enough."""
    lookup_df, stats = storage.checkpoint_with_aggregates(lookup_df, size=F.count("*"))
    return F.broadcast(lookup_df) if stats["size"] <= MAX_BROADCAST_ROWS else lookup_df


def with_join_hint(lookup_df: DataFrame, rows: int) -> DataFrame:
    """Hint a lookup table for a join with whole files: broadcast if small, otherwise sort-merge.

    JSON compresses so well that Spark might underestimate the files and broadcast them instead.
    """
    return lookup_df.hint("broadcast" if rows <= MAX_BROADCAST_ROWS else "merge")


@dataclass(frozen=True)
class SkewedKeys:
    """Skewed key ``values``, their salt bucket counts (``_blocks``) and the total bucket count."""

    key: list[str]
    values: DataFrame
    blocks: int

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a ``_salt`` column that spreads each skewed key across its buckets by row hash."""
        salt = F.zeroifnull(F.pmod(F.xxhash64(*rows.columns), "_blocks"))
        return self._with_blocks(rows).select(*rows.columns, salt.alias("_salt"))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each skewed key's rows for every ``_salt`` that ``scatter`` can assign."""
        salts = F.sequence(F.lit(0), F.zeroifnull(F.col("_blocks") - 1))
        return self._with_blocks(rows).select(
            *rows.columns, F.explode(salts).alias("_salt")
        )

    def _with_blocks(self, rows: DataFrame) -> DataFrame:
        return join_null_safe(rows, self.values, self.key, "left")


def find_crowded(
    rows: DataFrame, key: Sequence[str], limit: int | None = None
) -> SkewedKeys | None:
    """Return the skewed keys whose row count exceeds ``limit``, or None if there are none.

    Triggers a Spark job. Only the key columns are read, so it is cheaper to run on a stored table
    than on a DataFrame derived from it.
    """
    limit = limit or group_rows(rows.sparkSession)
    bucket_count = F.expr(
        f"least(ceil(count(*) / {limit:d}), {_MAX_BLOCKS}) AS _blocks"
    )
    skew_df = rows.groupBy(*key).agg(bucket_count).where("_blocks > 1")
    # There are usually few skewed keys, so a single action both counts and collects them.
    collected = skew_df.limit(_LOW_CARDINALITY_THRESHOLD + 1).toArrow()
    if len(collected) == 0:
        return None
    if len(collected) <= _LOW_CARDINALITY_THRESHOLD:
        skew_df = F.broadcast(
            rows.sparkSession.createDataFrame(collected, skew_df.schema)
        )
    else:
        skew_df = broadcast_if_small(skew_df)
    return SkewedKeys(
        list(key), skew_df, min(skew_df.agg(F.sum("_blocks")).first()[0], _MAX_BLOCKS)
    )


def colocate(
    rows: DataFrame, key: Sequence[str], crowded: SkewedKeys | None
) -> DataFrame:
    """Repartition by key so that downstream per-group operations share one shuffle.

    If the key is skewed, the input is returned unchanged and each operation shuffles on its own
    finer key after partial aggregation. Otherwise, rows are counted to bound the partition size.
    """
    return (
        repartition_by_row_count(rows, key, rows.count()) if crowded is None else rows
    )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    crowded: SkewedKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting any skewed keys.

    AQE skew join handling does not apply when the lookup table is aggregated on the join key.
    """
    if crowded is None:
        return rows.join(lookup_df, list(key), how)
    return (
        crowded.scatter(rows)
        .join(crowded.replicate(lookup_df), [*key, "_salt"], how)
        .drop("_salt")
    )


def salt_both_sides(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a many-to-many join and return them with the salted join key.

    Each side's skewed keys are split into salt buckets, and each pair of buckets gets its own key.
    Both sides are scanned once to detect skew.
    """
    sides, salt_cols = [left, right], []
    for skewed_index, skewed_keys in enumerate(
        [find_crowded(side, key) for side in sides]
    ):
        if skewed_keys is not None:
            salt_cols.append(f"_salt_{skewed_index}")
            sides = [
                (
                    skewed_keys.scatter
                    if index == skewed_index
                    else skewed_keys.replicate
                )(side)
                for index, side in enumerate(sides)
            ]
            sides = [side.withColumnRenamed("_salt", salt_cols[-1]) for side in sides]
    return *sides, [*key, *salt_cols]


def join_with_salting(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames after salting them with ``salt_both_sides``."""
    left, right, salted_key = salt_both_sides(left, right, key)
    return left.join(right, salted_key).drop(*salted_key[len(key) :])

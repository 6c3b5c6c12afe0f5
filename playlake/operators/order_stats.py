"""Exact ranks and medians from histograms.

Rows are counted by value first, so tasks only sort a group's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, rank_col: str, group_cols: Sequence[str], score: Column
) -> DataFrame:
    """Add each row's rank within its group, ordered by non-null ``score`` descending.

    Ties share a rank and leave a gap after it, as in SQL ``RANK``. The input is scanned twice.
    """
    join_keys = [*group_cols, "_merit"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("_merit"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.zeroifnull(F.sum("count").over(preceding_window)) + 1
    scored_df = df.withColumn("_merit", score)
    ranks = (
        scored_df.groupBy(*join_keys)
        .count()
        .select(*join_keys, rank.cast("int").alias(rank_col))
    )
    return scored_df.join(ranks, join_keys).select(*df.columns, rank_col)


def mark_median_rows(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``is_middle`` to a histogram, flagging the one or two values that define the median."""
    window = Window.partitionBy(*group_cols)
    midpoint = F.sum(count_col).over(window) / 2
    cumulative_count = F.sum(count_col).over(window.orderBy(value_col))
    return histogram.withColumn(
        "is_middle",
        midpoint.between(cumulative_count - F.col(count_col), cumulative_count),
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the exact median of a histogram from ``mark_median_rows``."""
    return F.avg(F.when(F.col("is_middle"), F.col(value_col)))

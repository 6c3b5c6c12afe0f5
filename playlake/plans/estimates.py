"""Queries for sketch-based estimates, sampling and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs import extracts
from playlake.operators import sampling, sketches
from playlake.sources.lake import Lake
from playlake.sources.tables import read_plays


def approx_yards_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of yards per play for each offense and season.

    Unlike the mean, quantiles distinguish a consistent offense from one reliant on rare long gains.
    """
    return sketches.estimate_yards_quantiles(read_plays(spark, data_dir))


def approx_distinct_plays(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Estimate distinct play and game counts by week, by season and overall from stored sketches.

    Compare with ``row_count`` to monitor duplication without shuffling the plays.
    """
    weekly_sketches = extracts.write_weekly_sketches(
        read_plays(spark, data_dir), Lake.open(spark, storage)
    )
    return sketches.estimate_distinct_counts(weekly_sketches)


def approx_frequent_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent combinations of offense, down and distance.

    Returns heavy hitters with more than 0.2% of all rows. These keys also cause data skew.
    """
    return sketches.find_frequent_situations(read_plays(spark, data_dir))


def stratified_game_sample(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write all plays for a deterministic 10% sample of each season's games and return the games.

    Sampling whole games preserves drives and scores, so any analysis can be tested on the sample.
    """
    return extracts.write_game_sample(
        read_plays(spark, data_dir), Lake.open(spark, storage)
    )


def bootstrap_ypp_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each team-season's yards per play, resampling games.

    Seasons have few games, so the ranking of teams with widely overlapping intervals is unreliable.
    """
    return sampling.compute_bootstrap_intervals(read_plays(spark, data_dir))

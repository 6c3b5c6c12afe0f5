"""Low-cost summary statistics over the full play table. Plays are not deduplicated first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import alias_columns, all_not_null, rollup_level
from playlake.schemas import PLAY_KEY, WEEK_KEY

YARDS_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog sketches have 2 ** SKETCH_BITS buckets, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def estimate_yards_quantiles(plays: DataFrame) -> DataFrame:
    """Compute approximate quantiles of yards gained per play, by offense and season."""
    probabilities = list(YARDS_QUANTILES.values())
    return (
        plays.where(football.is_scrimmage() & all_not_null("offense", "yards_gained"))
        .groupBy(F.col("offense").alias("team"), "season")
        .agg(
            F.count("*").alias("plays"),
            F.percentile_approx("yards_gained", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(YARDS_QUANTILES)}
        )
        .drop("quantiles")
    )


def build_weekly_sketches(plays: DataFrame) -> DataFrame:
    """Build row counts and mergeable HyperLogLog sketches of plays and games by season and week."""
    return (
        plays.where(football.has_play_key())
        .groupBy(*WEEK_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.concat_ws(":", *PLAY_KEY), SKETCH_BITS).alias("plays"),
            F.hll_sketch_agg("game_id", SKETCH_BITS).alias("games"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plays and games per week, per season and overall by merging sketches."""
    measures = {
        "row_count": F.sum("row_count"),
        "distinct_plays": F.hll_sketch_estimate(F.hll_union_agg("plays")),
        "distinct_games": F.hll_sketch_estimate(F.hll_union_agg("games")),
    }
    return (
        sketches.rollup(*WEEK_KEY)
        .agg(
            rollup_level("week", "season", "all").alias("level"),
            *alias_columns(measures),
        )
        .select("level", *WEEK_KEY, *measures)
    )


def find_frequent_situations(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the offense, down and distance combinations that exceed ``min_share`` of all plays.

    Map-side aggregation leaves so few rows that a sketch would be no cheaper, so the counts are
    exact. The total reuses the same shuffle.
    """
    counts = (
        plays.where(F.isnotnull("offense") & football.is_scrimmage())
        .groupBy(F.col("offense").alias("team"), "down", "distance")
        .agg(F.count("*").alias("estimated_plays"))
    )
    total = counts.agg(F.sum("estimated_plays")).scalar()
    is_frequent = F.col("estimated_plays") > min_share * F.col("total_plays")
    return counts.withColumn("total_plays", total).where(is_frequent)

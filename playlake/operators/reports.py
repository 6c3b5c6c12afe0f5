"""Standard reports over team-game statistics.

Averages are unweighted means of the rounded per-game values: every game has equal weight,
regardless of its play count. All offenses are included, even the tracked teams' opponents.
Ascending sorts put nulls first and descending sorts put them last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.frames import union_all
from playlake.functions.rounding import rounded_mean
from playlake.schemas import TEAM_GAME_STATS_SCHEMA

# Maps each reported average to its per-game source column and decimal places.
_AVERAGES = {
    "avg_ypp": ("yards_per_play", 2),
    "avg_success_rate": ("success_rate", 3),
    "avg_3rd_pct": ("third_down_pct", 3),
    "avg_big_play_pct": ("big_play_pct", 3),
    "avg_ppa": ("avg_ppa", 4),
}
_CORE_AVERAGES = ("avg_ypp", "avg_success_rate", "avg_3rd_pct", "avg_ppa")

# Dimension columns that identify a report row; all other columns are measures.
_LABEL_COLUMNS = ("team", "opponent", "season", "week", "is_home")


def _average_aggregates(*names: str) -> list[Column]:
    return [rounded_mean(*_AVERAGES[name]).alias(name) for name in names]


def _game_count() -> Column:
    return F.count("*").alias("games")


def league_averages(stats: DataFrame) -> DataFrame:
    """Return one row of averages over all team-games, as a quick sanity check on a load."""
    return stats.agg(*_average_aggregates(*_AVERAGES))


def team_season_offense(stats: DataFrame) -> DataFrame:
    """Aggregate offensive statistics by team and season."""
    return (
        stats.groupBy("team", "season")
        .agg(*_average_aggregates(*_CORE_AVERAGES), _game_count())
        .orderBy("season", F.desc("avg_ypp"), "team")
    )


def season_offense_trends(stats: DataFrame) -> DataFrame:
    """Aggregate league-wide offensive statistics by season."""
    output_names = (
        "league_avg_ypp",
        "league_success_rate",
        "league_3rd_pct",
        "league_avg_ppa",
    )
    return (
        stats.groupBy("season")
        .agg(*_average_aggregates(*_CORE_AVERAGES), F.sum("plays").alias("total_plays"))
        .withColumnsRenamed(dict(zip(_CORE_AVERAGES, output_names, strict=True)))
        .orderBy("season")
    )


def top_single_games(stats: DataFrame, top: int = 10) -> DataFrame:
    """Return the top team-games by yards per play."""
    tie_breakers = ("season", "week", "team", "opponent", "game_id", "is_home")
    measures = ("yards_per_play", "total_yards", "plays", "avg_ppa")
    return (
        stats.orderBy(F.desc("yards_per_play"), *tie_breakers)
        .limit(top)
        .select("team", "opponent", "season", "week", *measures)
    )


def third_down_by_team(stats: DataFrame) -> DataFrame:
    """Aggregate third-down statistics by team, over games with at least one attempt."""
    return (
        stats.where(F.col("third_down_attempts") > 0)
        .groupBy("team")
        .agg(
            *_average_aggregates("avg_3rd_pct"),
            F.sum("third_down_conv").alias("total_conversions"),
            F.sum("third_down_attempts").alias("total_attempts"),
            _game_count(),
        )
        .orderBy(F.desc("avg_3rd_pct"), "team")
    )


def home_away_splits(stats: DataFrame) -> DataFrame:
    """Aggregate offensive statistics by venue: home, away or unknown."""
    splits = stats.groupBy("is_home").agg(
        *_average_aggregates(*_CORE_AVERAGES), _game_count()
    )
    return splits.orderBy(F.desc("is_home"))


def big_play_leaders(stats: DataFrame, top: int = 20) -> DataFrame:
    """Return the team-seasons with the highest big-play rate."""
    return (
        stats.groupBy("team", "season")
        .agg(
            *_average_aggregates("avg_big_play_pct"),
            F.sum("big_plays").alias("total_big_plays"),
            _game_count(),
        )
        .orderBy(F.desc("avg_big_play_pct"), "season", "team")
        .limit(top)
    )


REPORTS: dict[int, Callable[[DataFrame], DataFrame]] = {
    1: team_season_offense,
    2: season_offense_trends,
    3: top_single_games,
    4: third_down_by_team,
    5: home_away_splits,
    6: big_play_leaders,
}


def to_long_table(reports: Mapping[int, DataFrame]) -> DataFrame:
    """Unpivot and union numbered reports, with one row per report, report row and measure."""
    return union_all(
        _unpivot_report(report_id, report_df)
        for report_id, report_df in reports.items()
    )


def _unpivot_report(report_id: int, report_df: DataFrame) -> DataFrame:
    columns = report_df.columns
    labels = (
        (
            label
            if label in columns
            else f"CAST(NULL AS {TEAM_GAME_STATS_SCHEMA[label]}) AS {label}"
        )
        for label in _LABEL_COLUMNS
    )
    measures = ", ".join(
        f"'{name}', double({name})" for name in columns if name not in _LABEL_COLUMNS
    )
    return report_df.selectExpr(
        f"{report_id:d} AS report",
        *labels,
        f"explode(map({measures})) AS (metric, metric_value)",
    )

"""Stage 3: write the team-game statistics and run reports on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.frames import filter_by_values
from playlake.operators.reports import REPORTS
from playlake.sources.lake import Lake, write_table

log = logging.getLogger(__name__)

STATS_ORDER = ("season", "week", "team")
STATS_VIEW = "stats"


def write_stats(stats: DataFrame, lake: Lake) -> int:
    """Overwrite the statistics table and return its row count.

    Rows are sorted by season, week and team, which lets a filter on season skip most files.
    ``game_id`` is the last sort key so that even a single team-week can be split across tasks.
    """
    metric_exprs = {"plays": F.zeroifnull(F.sum("plays"))}
    metrics = write_table(
        stats.orderBy(*STATS_ORDER, "game_id"), lake.stats, tallies=metric_exprs
    )
    log.info("Aggregated %(plays)d scrimmage plays into %(rows)d team-games", metrics)
    return metrics["rows"]


def load_stats(
    spark: SparkSession, lake: Lake, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Load statistics, optionally filtered by team or season, and register the ``stats`` view."""
    stats = filter_by_values(lake.read_stats(spark), team=team, season=season)
    stats.createOrReplaceTempView(STATS_VIEW)
    log.info("Loaded %d team-games (team=%s, season=%s)", stats.count(), team, season)
    return stats


def run_reports(
    spark: SparkSession, lake: Lake, team: str | None = None, season: int | None = None
) -> dict[int, DataFrame]:
    """Return the six reports keyed by number. Filters apply before any grouping or limit."""
    stats = load_stats(spark, lake, team, season)
    return {number: report(stats) for number, report in REPORTS.items()}

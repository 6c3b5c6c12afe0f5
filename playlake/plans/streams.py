"""Streaming queries that process all available data, stop, and return their output table.

Rerunning a query with the same ``storage`` resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.quality import compute_weekly_totals
from playlake.sources.lake import Lake
from playlake.sources.landing import land_files, stream_files
from playlake.sources.tables import read_raw_files, stream_plays
from playlake.streaming import activity, convert, current, double_pulls
from playlake.streaming.runs import few_listing_tasks


def stream_convert_raw_files(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    restart_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Convert the raw files as they land, across a restart, and return the weekly totals.

    The stream processes the files that landed before ``restart_at``, stops, and then resumes for
    the rest. Its output matches the batch conversion.
    """
    lake = Lake.open(spark, storage)
    files = read_raw_files(spark, data_dir)
    is_before_restart = F.col("landed_at") < restart_at
    for new_files in (files.where(is_before_restart), files.where(~is_before_restart)):
        land_files(new_files, lake)
        with few_listing_tasks(spark):
            convert.start_conversion(stream_files(spark, lake), lake).awaitTermination()
    totals = compute_weekly_totals(lake.read_processed(spark))
    return totals.drop("games")


def stream_latest_plays(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Deduplicate a stream of overlapping and revised pulls to the latest record per play.

    The record with the highest record id is kept, regardless of arrival order.
    """
    lake = Lake.open(spark, storage)
    current.start_latest_plays(stream_plays(spark, data_dir), lake).awaitTermination()
    value_columns = (
        "season",
        "week",
        "offense",
        "play_type",
        "yards_gained",
        "ppa",
        "landed_at",
    )
    latest = current.latest_plays_table(spark, lake).read()
    return latest.select("game_id", "play_id", "record_id", *value_columns)


def stream_team_game_stats(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Incrementally update the team-game statistics from the play stream.

    The table always matches ``compute_team_game_stats`` over the plays processed so far.
    """
    lake = Lake.open(spark, storage)
    current.start_team_game_stats(
        stream_plays(spark, data_dir), lake
    ).awaitTermination()
    return current.team_game_stats_table(spark, lake).read()


def stream_live_scoreboard(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Maintain the latest state of each game, handling duplicate and out-of-order plays.

    After each micro-batch, the games that advanced are also published to a change feed.
    """
    lake = Lake.open(spark, storage)
    current.start_scoreboard(stream_plays(spark, data_dir), lake).awaitTermination()
    scoreboards = current.scoreboard_table(spark, lake).read()
    return scoreboards.drop("season", "week", "record_id", "bucket")


def stream_play_windows(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Count games, plays, scores and big plays in one-hour windows that slide every 15 minutes.

    Measures game day activity. Late data still updates its windows, even if it is years late.
    """
    lake = Lake.open(spark, storage)
    activity.start_play_windows(stream_plays(spark, data_dir), lake).awaitTermination()
    return activity.windows_table(spark, lake).read().drop("first_slot", "span")


def stream_game_sessions(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Sessionize each game's plays to reveal breaks, delays and outlier timestamps.

    A gap of more than 15 minutes starts a new session, and a late row may merge two sessions.
    """
    lake = Lake.open(spark, storage)
    activity.start_game_sessions(stream_plays(spark, data_dir), lake).awaitTermination()
    return activity.sessions_table(spark, lake).read().drop("bucket")


def stream_match_double_pulls(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Find plays that differ between the home and away teams' pulls.

    Returns one row per pair of records that landed within 14 days of each other and differ in
    yards or ppa. A mismatch is the earliest sign that the source has revised a game.
    """
    lake = Lake.open(spark, storage)
    double_pulls.start_matching(stream_plays(spark, data_dir), lake).awaitTermination()
    return double_pulls.mismatches_log(spark, lake).read().drop("batch")

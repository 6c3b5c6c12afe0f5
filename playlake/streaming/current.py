"""Current-state tables with one row per play, team-game or game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.copies import deduplicate
from playlake.operators.game_stats import compute_team_game_stats
from playlake.operators.games import build_scoreboard
from playlake.schemas import (
    PLAY_KEY,
    PLAYS_SCHEMA,
    TEAM_GAME_KEY,
    TEAM_GAME_STATS_SCHEMA,
    WEEK_KEY,
)
from playlake.sources.keyed_table import KeyedTable
from playlake.sources.lake import Lake
from playlake.sources.storage import cached
from playlake.streaming.runs import (
    BatchLog,
    for_each_batch,
    for_each_update_batch,
    game_bucket,
    start,
)

SCOREBOARD_SCHEMA = {
    "game_id": "bigint",
    "home": "string",
    "away": "string",
    "home_score": "int",
    "away_score": "int",
    "possession": "string",
    "drive_number": "int",
    "play_number": "int",
    "period": "int",
    "seconds_left": "bigint",
    "season": "int",
    "week": "int",
    "record_id": "bigint",
}


def latest_plays_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table maintained by ``start_latest_plays``."""
    return KeyedTable(spark, lake.path("live/plays"), PLAYS_SCHEMA, PLAY_KEY, WEEK_KEY)


def start_latest_plays(
    plays: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each play; a lower ``record_id`` never replaces a higher one."""

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        table = latest_plays_table(batch.sparkSession, lake)
        latest_plays = deduplicate(batch)
        if not table.exists():
            table.overwrite(latest_plays, in_ranges=True)
            return
        with cached(latest_plays):
            table.merge(latest_plays, "record_id")

    return start(for_each_batch(plays, upsert), lake, "latest_plays", every)


def team_game_stats_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table maintained by ``start_team_game_stats``."""
    path = lake.path("live/team_game_stats")
    return KeyedTable(spark, path, TEAM_GAME_STATS_SCHEMA, TEAM_GAME_KEY, WEEK_KEY)


def start_team_game_stats(
    plays: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain team-game statistics that match the batch result over all plays processed so far.

    The state holds unrounded sums, and each batch upserts totals rather than increments, so a
    replayed batch is not double-counted.
    """

    def upsert(updates: DataFrame, _batch_id: int) -> None:
        team_game_stats_table(updates.sparkSession, lake).replace(updates)

    return start(
        for_each_update_batch(compute_team_game_stats(plays), upsert),
        lake,
        "team_game_stats",
        every,
    )


def scoreboard_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table maintained by ``start_scoreboard``."""
    path = lake.path("live/scoreboard")
    schema = {**SCOREBOARD_SCHEMA, "bucket": "bigint"}
    return KeyedTable(spark, path, schema, ["game_id", "bucket"], ["bucket"])


def scoreboard_updates(spark: SparkSession, lake: Lake) -> BatchLog:
    """Return the change feed of ``start_scoreboard``: the games updated by each batch."""
    return BatchLog(spark, lake.path("live/scoreboard_updates"), SCOREBOARD_SCHEMA)


def start_scoreboard(
    plays: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain each game's state as of its latest known play and publish each batch's changes."""

    def publish_updates(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        join_keys = ["game_id", "record_id"]
        change_feed = scoreboard_updates(spark, lake)
        table = scoreboard_table(spark, lake)
        # Spark emits every game that received a row, even a late row that changed nothing.
        published = table.look_up(
            batch.select(*join_keys, game_bucket().alias("bucket"))
        )
        updates = change_feed.append(
            batch.join(published, join_keys, "left_anti"), batch_id
        )
        table.replace(updates.withColumn("bucket", game_bucket()))

    return start(
        for_each_update_batch(build_scoreboard(plays), publish_updates),
        lake,
        "scoreboard",
        every,
    )

"""Build deduplicated play and statistics tables and update them incrementally."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.football import has_play_key
from playlake.operators import copies
from playlake.operators.game_stats import compute_team_game_stats
from playlake.operators.raw_plays import convert_files
from playlake.schemas import (
    PLAY_KEY,
    PROCESSED_SCHEMA,
    TEAM_GAME_STATS_SCHEMA,
    WEEK_KEY,
)
from playlake.sources.keyed_table import KeyedTable, filter_by_keys
from playlake.sources.lake import Lake, read_table, write_table
from playlake.sources.storage import cached

log = logging.getLogger(__name__)

DEDUPLICATED_SCHEMA = {"record_id": "bigint", **PROCESSED_SCHEMA, "copies": "bigint"}
MERGED_PLAYS_SCHEMA = {
    **PROCESSED_SCHEMA,
    "landed_at": "timestamp",
    "merge_action": "string",
}
CURRENT_STATS_SCHEMA = {**TEAM_GAME_STATS_SCHEMA, "refreshed": "boolean"}


@dataclass(frozen=True)
class MergeResult:
    """Counts of plays inserted and updated by a merge, and of rows rejected for a missing id."""

    inserted: int
    updated: int
    rejected: int


def write_deduplicated(plays: DataFrame, lake: Lake) -> DataFrame:
    """Write the latest record per play, partitioned by season and week, and return the table."""
    path = lake.path("deduplicated")
    latest_plays = copies.deduplicate(plays.select("record_id", *PROCESSED_SCHEMA))
    metric_exprs = {"copies": F.zeroifnull(F.sum("copies"))}
    write_metrics = write_table(
        latest_plays,
        path,
        WEEK_KEY,
        sort_by=["game_id"],
        rebalance=False,
        tallies=metric_exprs,
    )
    log.info(
        "Kept %d plays; removed %d further copies and %d rows lacking an id",
        write_metrics["rows"],
        write_metrics["copies"] - write_metrics["rows"],
        plays.count() - write_metrics["copies"],
    )
    return read_table(plays.sparkSession, path, DEDUPLICATED_SCHEMA)


def merged_plays_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the merged table: one row per play, with its landing time and last ``merge_action``."""
    return KeyedTable(
        spark, lake.path("merged_plays"), MERGED_PLAYS_SCHEMA, PLAY_KEY, WEEK_KEY
    )


def seed_merged_plays(plays: DataFrame, lake: Lake) -> int:
    """Initialize ``merged_plays_table`` with the latest record per play; return the row count."""
    latest_plays = copies.deduplicate(
        plays.select("record_id", *PROCESSED_SCHEMA, "landed_at")
    )
    table = merged_plays_table(plays.sparkSession, lake)
    return table.overwrite(
        latest_plays.withColumn("merge_action", F.lit("kept")), in_ranges=True
    )


def merge_raw_files(files: DataFrame, lake: Lake) -> MergeResult:
    """Upsert plays from raw files into ``merged_plays_table``.

    An existing play is updated only by a record that landed strictly later, so the merge is
    idempotent and can be retried after an interruption.
    """
    table = merged_plays_table(files.sparkSession, lake)
    with cached(copies.get_latest_landed_plays(convert_files(files))) as incoming:
        rejected = incoming.where(~has_play_key()).agg(F.sum("copies")).first()[0] or 0
        inserted, updated = table.merge(incoming.where(has_play_key()), "landed_at")
    result = MergeResult(inserted, updated, rejected)
    log.info("Merged raw files into %s: %s", table.path, result)
    return result


def current_stats_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of team-game statistics over the latest record per play, keyed by game."""
    return KeyedTable(
        spark, lake.path("stats/current"), CURRENT_STATS_SCHEMA, ["game_id"], WEEK_KEY
    )


def seed_current_stats(plays: DataFrame, lake: Lake) -> int:
    """Initialize ``current_stats_table`` from all plays loaded so far; return the row count."""
    stats = compute_team_game_stats(plays, deduplicate=True).withColumn(
        "refreshed", F.lit(False)
    )
    return current_stats_table(plays.sparkSession, lake).overwrite(stats)


def refresh_stats(plays: DataFrame, new_plays: DataFrame, lake: Lake) -> int:
    """Recompute statistics for the games in ``new_plays`` and return the number of games.

    ``plays`` must already include ``new_plays``. All team-game rows of an affected game are
    replaced, even if recomputing it produces no rows.
    """
    table = current_stats_table(plays.sparkSession, lake)
    with cached(
        new_plays.where(has_play_key()).select("game_id").distinct()
    ) as affected_games:
        game_count = affected_games.count()
        stats = compute_team_game_stats(
            filter_by_keys(plays, affected_games), deduplicate=True
        )
        table.replace(stats.withColumn("refreshed", F.lit(True)), keys=affected_games)
    log.info("Refreshed the statistics of %d games in %s", game_count, table.path)
    return game_count

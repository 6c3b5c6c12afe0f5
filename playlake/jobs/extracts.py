"""Extracts of the plays table for downstream use: raw JSON, a game sample and weekly sketches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from playlake.operators import raw_export, sampling, sketches
from playlake.schemas import WEEK_KEY
from playlake.sources import landing
from playlake.sources.keyed_table import KeyedTable
from playlake.sources.lake import Lake, overwrite_table, write_table

log = logging.getLogger(__name__)


def export_raw_json(plays: DataFrame, lake: Lake) -> DataFrame:
    """Export plays to a landing area and return per-pull control totals from the written files.

    Raises FileExistsError if the lake already contains raw files. Landed files are never
    overwritten, so they would be mistaken for part of this export.
    """
    spark = plays.sparkSession
    if landing.list_week_folders(spark, lake):
        raise FileExistsError(
            f"{lake.root} holds raw files already; export to a new location."
        )
    file_count = landing.land_fragments(raw_export.to_json_fragments(plays), lake)
    log.info("Exported %d files to %s", file_count, lake.root)
    return raw_export.summarize_pulls(
        landing.read_fragments(spark, lake, raw_export.OBJECT_START)
    )


def write_game_sample(plays: DataFrame, lake: Lake, one_in_n: int = 10) -> DataFrame:
    """Write all rows for a deterministic sample of each season's games and return those games."""
    games = overwrite_table(
        sampling.sample_games(plays, one_in_n), lake.path("sample/games")
    )
    sampled_plays = sampling.filter_to_sampled_games(plays, games)
    write_metrics = write_table(sampled_plays, lake.path("sample/plays"), WEEK_KEY)
    log.info("Sampled %(rows)d rows", write_metrics)
    return games


def write_weekly_sketches(plays: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the sketches for the weeks in ``plays`` and return the full sketch table.

    ``plays`` must contain complete weeks. Sketches for other weeks are preserved, so adding a week
    only requires scanning that week.
    """
    weekly_sketches = sketches.build_weekly_sketches(plays)
    table = KeyedTable(
        plays.sparkSession,
        lake.path("sketches"),
        dict(weekly_sketches.dtypes),
        WEEK_KEY,
        ["season"],
    )
    table.replace(weekly_sketches)
    return table.read()

"""Table previews that include the total row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.frames import filter_by_values
from playlake.schemas import PROCESSED_SCHEMA

PREVIEW_ROWS = 10


def preview(
    df: DataFrame, sort_cols: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, with the full row count as ``total_rows``."""
    total_rows = df.agg(F.count("*")).scalar()
    return df.orderBy(*sort_cols).limit(limit).withColumn("total_rows", total_rows)


def preview_plays(
    plays: DataFrame,
    season: int | None = None,
    week: int | None = None,
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Preview plays for a season and week, in ``record_id`` order if present, else play order."""
    play_order = ("season", "week", "game_id", "drive_number", "play_number", "play_id")
    sort_cols = ("record_id",) if "record_id" in plays.columns else play_order
    preview_df = preview(
        filter_by_values(plays, season=season, week=week), sort_cols, limit
    )
    return preview_df.select(*PROCESSED_SCHEMA, "total_rows")


def preview_stats(
    stats: DataFrame,
    team: str | None = None,
    season: int | None = None,
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Preview team-game statistics for a team and season."""
    sort_cols = ("season", "week", "game_id", "team", "opponent", "is_home")
    return preview(filter_by_values(stats, team=team, season=season), sort_cols, limit)

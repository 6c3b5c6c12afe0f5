"""Inspect a single landed API pull, identified by season, week and team."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playlake.functions.object_keys import key_for
from playlake.operators.raw_plays import preview_files
from playlake.schemas import SOURCE_COLUMNS
from playlake.sources import landing
from playlake.sources.lake import Lake

log = logging.getLogger(__name__)


def preview_pull(
    spark: SparkSession, lake: Lake, season: int, week: int, team: str
) -> DataFrame | None:
    """Return the pull's play count and first three plays in full, or None if it has not landed."""
    path = _find_pull_path(spark, lake, key_for(season, week, team))
    if path is None:
        return None
    return preview_files(landing.read_paths(spark, [path]), list(SOURCE_COLUMNS))


def read_pull_with_inferred_schema(
    spark: SparkSession, lake: Lake, season: int, week: int, team: str
) -> DataFrame | None:
    """Read the pull with schema inference, or return None if it has not landed.

    Confirms that the session can access storage and reveals fields not in the declared schema.
    """
    path = _find_pull_path(spark, lake, key_for(season, week, team))
    return None if path is None else spark.read.json(path)


def _find_pull_path(spark: SparkSession, lake: Lake, object_key: str) -> str | None:
    path = landing.find_file(spark, lake, object_key)
    if path is None:
        log.warning("Not found: %s", object_key)
    return path

"""Queries that ingest source API responses and load them into lake tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.frames import create_small_df
from playlake.jobs import convert, extracts, incremental, update
from playlake.jobs.ingest import ingest
from playlake.jobs.stages import AGGREGATE, CONVERT, run_stages, run_update
from playlake.operators import ingest as requests
from playlake.operators.quality import compute_weekly_totals
from playlake.sources.lake import Lake
from playlake.sources.landing import land_files
from playlake.sources.tables import (
    read_api_responses,
    read_plays,
    read_raw_files,
    read_raw_keys,
    read_teams,
)


def _restore_lake(spark: SparkSession, data_dir: str, storage: str | None) -> Lake:
    """Open a lake and restore the archived raw files to its landing area."""
    lake = Lake.open(spark, storage)
    land_files(read_raw_files(spark, data_dir), lake)
    return lake


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have no landed file and need to be backfilled.

    One row per pending tracked team, season and week. Any landed file counts as complete, even an
    empty or corrupt one; use ``landing_completeness`` to detect those.
    """
    grid = requests.build_request_grid(read_teams(spark, data_dir))
    return requests.find_pending_requests(grid, read_raw_keys(spark, data_dir))


def ingest_raw_plays(
    spark: SparkSession, data_dir: str, storage: str | None = None, run_no: int = 1
) -> DataFrame:
    """Ingest missing raw files and return the outcome of each request.

    One row per tracked team, season and week. ``outcome`` is ``skipped`` if the file already
    existed, ``success`` if one was written, ``empty`` if there was no game, or ``failed``.
    """
    lake = _restore_lake(spark, data_dir, storage)
    grid = requests.build_request_grid(read_teams(spark, data_dir))
    return ingest(lake, grid, read_api_responses(spark, data_dir), run_no).outcomes


def ingest_rerun_tally(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    runs: Sequence[int] = (1, 2),
) -> DataFrame:
    """Run ingestion repeatedly against one landing area and count each run's outcomes.

    Reruns detect completed requests from the landed files alone, so the counts show how many of
    one run's failures were recovered by the next.
    """
    lake = _restore_lake(spark, data_dir, storage)
    grid = requests.build_request_grid(read_teams(spark, data_dir))
    outcome_counts = []
    for run_no in runs:
        result = ingest(lake, grid, read_api_responses(spark, data_dir), run_no)
        outcome_counts += [
            (run_no, outcome, count, result.plays_landed if outcome == "success" else 0)
            for outcome, count in result.tally.items()
        ]
    schema = {
        "run_no": "int",
        "outcome": "string",
        "requests": "bigint",
        "plays_landed": "bigint",
    }
    return create_small_df(spark, outcome_counts, schema)


def convert_raw_plays(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Convert all landed play files and return the processed table.

    Each JSON element becomes one typed row, including duplicates. Values of the wrong type become
    null, and an unparseable file produces one all-null row, so nothing is silently dropped.
    """
    lake = _restore_lake(spark, data_dir, storage)
    convert.convert(spark, lake)
    return lake.read_processed(spark)


def convert_one_season(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    season: int = 2024,
    first_load: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Reprocess one season with files landed since the initial load and return weekly totals.

    The table is first built from files landed before ``first_load``. Only ``season`` is then reread
    and overwritten, which picks up late-arriving files without a full reload.
    """
    lake = Lake.open(spark, storage)
    files = read_raw_files(spark, data_dir)
    is_initial_load = F.col("landed_at") < first_load
    land_files(files.where(is_initial_load), lake)
    convert.convert(spark, lake)
    land_files(files.where(~is_initial_load), lake)
    convert.convert(spark, lake, season)
    totals = compute_weekly_totals(lake.read_processed(spark))
    return totals.select("season", "week", "row_count", "games", "total_yards")


def build_play_table(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Build the ``plays`` table from raw files, with sequence numbers in arrival order.

    Analyses need to identify each play's latest version and the team it was fetched for; the
    processed table records neither. Reruns on the same ``storage`` append only new files.
    """
    files = read_raw_files(spark, data_dir)
    teams = read_teams(spark, data_dir)
    return convert.append_to_plays_table(files, teams, Lake.open(spark, storage))


def verify_processed_counts(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write and validate the processed table, then return row counts by season and week.

    A week that is missing or far smaller than adjacent weeks indicates an incomplete load. Fails if
    the stored columns do not match the declared schema.
    """
    lake = Lake.open(spark, storage)
    convert.write_processed(read_plays(spark, data_dir), lake)
    return convert.verify_processed_table(spark, lake)


def run_all_stages(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Run the ingest, convert and aggregate stages and return the status of each.

    This is the scheduled load. A failed stage is recorded with its error, and downstream stages
    still run on the existing data.
    """
    return run_stages(
        spark, _restore_lake(spark, data_dir, storage), data_dir
    ).as_table(spark)


def end_to_end_after_restart(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Simulate an interrupted run, restart the pipeline and return the statistics.

    The first run stops after converting one season. The result matches an uninterrupted run because
    landed files are skipped and both tables are overwritten.
    """
    lake = _restore_lake(spark, data_dir, storage)
    run_stages(spark, lake, data_dir, skip={CONVERT, AGGREGATE}).raise_if_failed()
    convert.convert(spark, lake, requests.SEASONS[0])
    run_stages(spark, lake, data_dir).raise_if_failed()
    return lake.read_stats(spark)


def incremental_lake_update(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    runs: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Load the archive, apply each ingest run incrementally and return the run ledger.

    This is the in-season load: it converts only new files and recomputes only the affected games.
    The ledger has one row per run and week that received a file, with that week's updated totals.
    """
    lake = Lake.open(spark, storage)
    for run_no in runs:
        run_update(spark, lake, data_dir, run_no).raise_if_failed()
    return update.read_ledger(spark, lake)


def export_plays_as_raw_json(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Export plays as raw JSON files, then read them back and return totals per API pull.

    Use this to rebuild a lost landing area or feed a system that expects the source format. The
    totals reconcile the exported files with the table.
    """
    return extracts.export_raw_json(
        read_plays(spark, data_dir), Lake.open(spark, storage)
    )


def dedupe_plays(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write and return the latest record for each play, with its occurrence count.

    A game between two tracked teams is ingested once per team, which doubles every count. Rows
    missing either id cannot be deduplicated and are dropped.
    """
    return incremental.write_deduplicated(
        read_plays(spark, data_dir), Lake.open(spark, storage)
    )


def merge_raw_files_into_plays(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Upsert the raw files into the deduplicated plays and return each play's merge action.

    A play is ``inserted`` if it is new, ``updated`` if its file landed after the stored record,
    and ``kept`` otherwise. Only files containing a changed play are rewritten.
    """
    lake = Lake.open(spark, storage)
    incremental.seed_merged_plays(read_plays(spark, data_dir), lake)
    incremental.merge_raw_files(read_raw_files(spark, data_dir), lake)
    value_cols = (
        "season",
        "week",
        "offense",
        "down",
        "yards_gained",
        "ppa",
        "wallclock",
        "landed_at",
    )
    merged = incremental.merged_plays_table(spark, lake).read()
    return merged.select("game_id", "play_id", *value_cols, "merge_action")


def refresh_stats_for_late_pulls(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    first_load: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Write statistics for the initial load, then refresh only games with late-arriving data.

    Plays are deduplicated to their latest record. ``refreshed`` flags games with a row that landed
    at or after ``first_load``.
    """
    lake = Lake.open(spark, storage)
    plays = read_plays(spark, data_dir)
    is_initial_load = F.col("landed_at") < first_load
    incremental.seed_current_stats(plays.where(is_initial_load), lake)
    incremental.refresh_stats(plays, plays.where(~is_initial_load), lake)
    return incremental.current_stats_table(spark, lake).read()

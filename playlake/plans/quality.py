"""Data quality queries that check the completeness and validity of the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs.aggregate import write_stats
from playlake.jobs.convert import convert_with_quarantine, write_converted
from playlake.jobs.validate import check_load, validate
from playlake.operators import continuity, ingest, quality, raw_quality, revisions
from playlake.operators.game_stats import compute_team_game_stats
from playlake.sources.lake import Lake
from playlake.sources.tables import (
    read_api_log,
    read_plays,
    read_raw_files,
    read_season_weeks,
    read_teams,
)


def validation_report(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Convert the raw files and report volumes, rejects, duplicates, nulls and compression.

    Returns a single row, which is also written to the lake. A record is rejected if it is missing
    an id, and is a duplicate if another record has the same ids.
    """
    lake = Lake.open(spark, storage)
    files = read_raw_files(spark, data_dir)
    write_converted(files, lake)
    return validate(files, lake)


def validation_checks(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load the raw files and run validation checks on the stored tables.

    Returns one row per check with its ``found`` and ``expected`` values. Counts must reconcile
    across layers, and there should be no rejects or duplicates.
    """
    lake = Lake.open(spark, storage)
    files = read_raw_files(spark, data_dir)
    write_converted(files, lake)
    write_stats(compute_team_game_stats(lake.read_processed(spark)), lake)
    return check_load(files, validate(files, lake), lake)


def quarantine_raw_records(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Convert the usable records, quarantine the rest and report counts per file.

    A record is ``rejected`` if it cannot be identified and ``damaged`` if a value had to be parsed
    as null. A malformed record does not affect other records in the same file.
    """
    return convert_with_quarantine(
        read_raw_files(spark, data_dir), Lake.open(spark, storage)
    )


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in each season's raw files.

    An undeclared field or a changed type indicates schema drift in the source.
    """
    return raw_quality.infer_schema(read_raw_files(spark, data_dir))


def column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates by play type and column.

    A kickoff has no down by design, while a rush without one is missing data. An overall null rate
    cannot distinguish the two.
    """
    return quality.compute_null_rates(read_plays(spark, data_dir))


def dictionary_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each data dictionary rule, by season.

    Rules with no violations are included. ``first_record_id`` identifies an example violation.
    """
    return quality.count_rule_violations(
        read_plays(spark, data_dir), quality.play_rules(), "record_id"
    )


def stats_rule_violations(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Count the stored team-game rows that violate each data dictionary rule, by season.

    Missing ids, names and yards in plays surface here as null columns and as games without exactly
    two rows. ``first_game_id`` identifies an example violation.
    """
    lake = Lake.open(spark, storage)
    write_stats(compute_team_game_stats(read_plays(spark, data_dir)), lake)
    return quality.count_stats_violations(lake.read_stats(spark))


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usable, late and confirmed missing files for each tracked team and season.

    A week is confirmed missing if an opponent's file shows that the team played that week.
    """
    return raw_quality.check_landing_completeness(
        read_teams(spark, data_dir),
        read_raw_files(spark, data_dir),
        read_season_weeks(spark, data_dir),
    )


def api_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of rate limits, server errors and network failures by run and hour.

    ``wait_seconds`` is the total backoff time, which indicates whether to throttle requests.
    """
    return ingest.summarize_request_health(read_api_log(spark, data_dir))


def double_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplication and conflicting plays from overlapping pulls, per game.

    ``inflation`` is the number of rows per distinct play, i.e. the factor by which the game's
    counts are overstated without deduplication.
    """
    return revisions.double_pull_audit(read_plays(spark, data_dir))


def play_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each play with its validity interval.

    The source corrects yards and adds ppa after a game. The history explains why a metric differs
    from a previously reported value.
    """
    return revisions.build_revision_history(read_plays(spark, data_dir))


def play_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays missing from all pulls by detecting gaps in each drive's play numbers.

    Returns one row per range of missing numbers. Plays missing from the end of a drive cannot be
    detected.
    """
    return quality.find_sequence_gaps(read_plays(spark, data_dir))


def play_state_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays whose field position, down, distance or score conflicts with the previous play.

    This catches incorrect values that are within range and therefore pass all row-level checks.
    """
    return continuity.find_state_discontinuities(read_plays(spark, data_dir))


def wallclock_outside_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays whose wallclock timestamp falls outside their assigned week.

    Results are grouped by assigned and actual week to distinguish a game assigned to the wrong
    week from a few bad timestamps.
    """
    return quality.find_wallclock_outside_week(
        read_plays(spark, data_dir), read_season_weeks(spark, data_dir)
    )


def team_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names missing from the teams table and suggest the most likely match.

    All other queries match names exactly, so each spelling variant splits a team's statistics.
    """
    return quality.find_team_name_mismatches(
        read_plays(spark, data_dir), read_teams(spark, data_dir)
    )

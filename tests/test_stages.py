"""Test the load pipeline end to end: stage failures, restarts and output validation."""

from pathlib import Path

import pytest

from playlake.jobs import stages
from playlake.jobs.validate import check_load, validate
from playlake.plans import quality, sql
from playlake.sources import landing
from playlake.sources.lake import Lake
from tests.helpers import (
    query_rows,
    assert_same_table,
    read_data_files,
    run_duckdb,
    make_source_play,
    make_df,
    make_raw_file,
    make_response,
    make_tracked_teams,
    to_tuples,
    write_tables,
)

GAME_PLAYS = [
    make_source_play(yards_gained=7),
    make_source_play(offense="B", defense="A"),
    make_source_play(down=None),
]


@pytest.fixture
def tables(tmp_path):
    responses = [
        make_response(GAME_PLAYS, team="A"),
        make_response(GAME_PLAYS, team="B"),
    ]
    return write_tables(
        tmp_path, teams=make_tracked_teams("A", "B"), api_responses=responses
    )


@pytest.mark.parametrize("root", ["", " ", "lakes/[new]"])
def test_lake_rejects_blank_or_glob_root(root):
    with pytest.raises(ValueError, match="storage location"):
        Lake(root)


def test_downstream_stages_run_after_stage_failure(spark, lake, tmp_path):
    landing.land_files(make_df(spark, "raw_files", [make_raw_file(GAME_PLAYS)]), lake)
    summary = stages.run_stages(spark, lake, str(tmp_path / "missing"))
    ingest_result, *downstream_results = to_tuples(summary.as_table(spark))
    assert (
        ingest_result[:3] == ("1-Ingest", "FAILED", None)
        and "teams.parquet" in ingest_result[3]
    )
    assert downstream_results == [
        ("2-Convert", "OK", 3, None),
        ("3-Aggregate", "OK", 2, None),
    ]
    assert summary.exit_code == 1
    with pytest.raises(RuntimeError, match="1-Ingest failed"):
        summary.raise_if_failed()


def test_restart_removes_partial_output_of_interrupted_run(spark, lake, tables):
    landing.land_files(make_df(spark, "raw_files", [make_raw_file(GAME_PLAYS)]), lake)
    # Write synthetic truncated files to simulate the output of an interrupted run.
    for output_dir in (f"{lake.processed}/season=2024/week=7", lake.stats):
        Path(output_dir).mkdir(parents=True)
        Path(output_dir, "cut-off.parquet").write_bytes(b"PAR1")
    for _ in range(2):
        assert stages.run_stages(spark, lake, tables).exit_code == 0
        stats_df = lake.read_stats(spark).select("team", "plays", "total_yards")
        assert to_tuples(stats_df) == [("A", 2, 14), ("B", 2, 8)]
    assert len(read_data_files(lake.root, "*.json")) == 2
    assert not read_data_files(lake.root, "cut-off*")


def test_validation_report_matches_converted_data(spark, lake, odd_dir):
    expected_sql = """
        SELECT count(*) AS total_plays,
            count(DISTINCT (game_id, season, week, offense, defense, home = offense))
                FILTER (down IS NOT NULL AND distance IS NOT NULL) AS stat_rows,
            27 AS schema_columns,
            count(DISTINCT season) AS seasons,
            count(DISTINCT split_part(object_key, '/', -1)) AS teams,
            count(*) FILTER (game_id IS NULL OR play_id IS NULL) AS rejected_records,
            count(game_id || ':' || play_id) - count(DISTINCT game_id || ':' || play_id)
                AS duplicate_records,
            avg(1 - list_count(list_value(UNPACK(COLUMNS(* EXCLUDE (
                season, week, object_key, landed_at, element_no, total_plays, play))::TEXT))) / 27)
                AS null_rate
        FROM converted_plays"""
    report_df = quality.validation_report(spark, odd_dir, lake.root)
    assert_same_table(
        report_df.drop("compression_ratio"),
        run_duckdb(odd_dir, sql.with_shared_ctes(expected_sql)),
    )

    ((raw_bytes,),) = query_rows(
        odd_dir, "SELECT sum(strlen(content))::INT FROM play_files"
    )
    table_bytes = sum(map(len, read_data_files(lake.processed).values()))
    assert report_df.first().compression_ratio == raw_bytes / table_bytes
    assert_same_table(spark.read.parquet(lake.path("reports/validation")), report_df)


def test_load_checks_detect_duplicates_and_stale_tables(spark, lake, tables):
    def get_failed_checks():
        files_df = landing.read_files(spark, lake)
        failed_df = check_load(files_df, validate(files_df, lake), lake).where(
            "NOT passed"
        )
        failures = {row.check: (row.found, row.expected) for row in failed_df.collect()}
        # With so few rows, the Parquet output is larger than the JSON input.
        assert failures.pop("compression_ratio")[0] < 1
        return failures

    stages.run_stages(spark, lake, tables)
    late_file = make_raw_file([make_source_play(game_id=None)], week=2)
    landing.land_files(make_df(spark, "raw_files", [late_file]), lake)
    assert get_failed_checks() == {
        "duplicate_records": (3, 0),
        "records_converted": (6, 7),
    }

    stages.run_stages(spark, lake, tables, skip={stages.INGEST, stages.AGGREGATE})
    assert get_failed_checks() == {
        "duplicate_records": (3, 0),
        "rejected_records": (1, 0),
        "team_games_stored": (2, 3),
        "plays_aggregated": (4, 5),
    }

"""End-to-end CLI tests, from ingestion into an empty lake through reporting."""

import pytest

from playlake import cli
from playlake.plans.catalog import QUERIES
from tests.helpers import (
    make_source_play,
    make_raw_file,
    make_response,
    make_tracked_teams,
    to_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a function that runs a CLI command, asserts its exit code and returns its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)

    def run_command(*args, exit_code=0):
        assert cli.main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_run_requires_storage_option(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--tables", "somewhere")
    assert "--storage" in capsys.readouterr().err


def test_list_includes_all_queries(run):
    assert set(QUERIES) <= set(run("list").splitlines())


def test_failed_stage_returns_nonzero_exit_code(run, lake, tmp_path):
    assert "FAILED" in run(
        "ingest", "--storage", lake.root, "--tables", tmp_path, exit_code=1
    )


def test_session_startup_failure_writes_summary_to_console_and_log(
    lake, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda *_: 1 / 0)
    log_file = tmp_path / "run.log"
    args = [
        "run",
        "--storage",
        lake.root,
        "--tables",
        "tables",
        "--log-file",
        str(log_file),
    ]
    assert cli.main(args) == 1
    captured = capsys.readouterr()
    for text in (captured.out, captured.err, log_file.read_text()):
        assert text.count("SKIPPED") == 3


def test_end_to_end_from_api_responses_to_reports_and_queries(
    spark, run, lake, tmp_path
):
    plays = [
        make_source_play(offense="Old Mill", yards_gained=21),
        make_source_play(play_type="Punt"),
    ]
    tables_dir = write_tables(
        tmp_path,
        teams=make_tracked_teams("A"),
        raw_files=[make_raw_file(plays, "Old Mill", season=2026)],
        api_responses=[make_response(plays, season=2026)],
    )

    def run_on_lake(command, *args, **kwargs):
        return run(command, "--storage", lake.root, *args, **kwargs)

    assert "1 files restored" in run_on_lake("restore", "--tables", tables_dir)
    assert (
        run_on_lake("run", "--tables", tables_dir, "--seasons", 2026).count("OK") == 3
    )
    assert "Punt" in run_on_lake("show-raw", 2026, 1, "Old Mill")
    assert "yardsGained: long" in run_on_lake("show-schema", 2026, 1, "A")
    assert "2026" in run_on_lake("convert", "--season", 2026)
    assert "Old Mill" in run_on_lake("show-processed", "--week", 1)
    assert "Old Mill" not in run_on_lake("show-stats", "--team", "A")
    assert "21.0" in run_on_lake("report", "--team", "Old Mill")
    assert "duplicate_records |false" in run_on_lake("validate", exit_code=1)

    run_on_lake("aggregate", "--deduplicate", "--no-special-teams")
    assert "1 play" in run_on_lake(
        "report", "--sql", "SELECT sum(plays) || ' play' FROM stats"
    )

    run_on_lake("build-plays", "--tables", tables_dir)
    run_on_lake("stream", "team-game-stats")
    assert spark.read.parquet(lake.path("live/team_game_stats")).count() == 2
    run(
        "query",
        "double_pull_audit",
        "--tables",
        lake.tables,
        "--output",
        tmp_path / "audit",
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "audit"))) == [
        (1, 2, 4, 2, 2.0, 0, 0)
    ]

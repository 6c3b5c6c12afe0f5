"""Tests for landing raw files, resolving request outcomes and calling the source API.

The token, URL and malformed payloads are synthetic test data.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from playlake.functions.object_keys import key_for
from playlake.jobs import pulls
from playlake.jobs.extracts import export_raw_json
from playlake.jobs.ingest import fetch_pending, ingest
from playlake.operators.ingest import build_request_grid
from playlake.sources import landing
from playlake.sources.lake import Lake
from playlake.sources.source_api import ApiResponse, SourceApi
from tests.helpers import (
    read_data_files,
    make_source_play,
    make_df,
    make_play,
    make_raw_file,
    make_response,
    make_tracked_teams,
    to_tuples,
)
from tests.odd_tables import TRACKED_TEAMS

API_URL = "https://plays.invalid/plays"


@pytest.fixture(params=["arrow", "spark"])
def either_writer(request, spark, monkeypatch):
    if request.param == "spark":
        monkeypatch.setattr(landing, "_arrow_location", lambda spark, folder: None)
        spark.conf.set(landing.FOLDER_LAYOUT_SETTING, "true")


def land_raw_files(spark, lake, *files):
    return landing.land_files(make_df(spark, "raw_files", files), lake)


def read_landed_files(spark, lake):
    return dict(
        to_tuples(landing.read_files(spark, lake).select("object_key", "content"))
    )


def make_request_grid(spark, weeks):
    return build_request_grid(
        make_df(spark, "teams", make_tracked_teams("A")), [2024], weeks
    )


def test_landing_preserves_special_characters_in_team_names(spark, lake, either_writer):
    files = [
        make_raw_file([{"playText": team}], team)
        for team in TRACKED_TEAMS
        if "/" not in team
    ]
    assert land_raw_files(spark, lake, *files) == len(files)
    actual = {
        key: content.strip() for key, content in read_landed_files(spark, lake).items()
    }
    assert actual == {file["object_key"]: file["content"] for file in files}


def test_landed_file_is_never_overwritten(spark, lake, either_writer):
    land_raw_files(spark, lake, make_raw_file("[1]"))
    assert (
        land_raw_files(spark, lake, make_raw_file("[2]"), make_raw_file("[3]", "B"))
        == 1
    )
    assert sorted(map(json.loads, read_landed_files(spark, lake).values())) == [
        [1],
        [3],
    ]


def test_folder_layout_requires_opt_in(spark, lake, monkeypatch):
    monkeypatch.setattr(landing, "_arrow_location", lambda spark, folder: None)
    with pytest.raises(OSError, match=landing.FOLDER_LAYOUT_SETTING):
        land_raw_files(spark, lake, make_raw_file("[1]"))
    assert land_raw_files(spark, Lake.open(spark), make_raw_file("[1]")) == 1


def test_s3_options_come_from_spark_config(spark):
    spark.conf.set("fs.s3a.endpoint", "https://store.invalid")
    spark.conf.set("fs.s3a.access.key", "made-up-key")
    spark.conf.set("fs.s3a.bucket.plays.access.key", "made-up-bucket-key")
    expected = {
        "endpoint_override": "https://store.invalid",
        "access_key": "made-up-bucket-key",
    }
    assert landing.get_s3_options(spark, "plays") == expected


def test_export_writes_one_json_array_per_pull(spark, lake, either_writer):
    rows = [
        make_play(pulled_team=team, yards_gained=yards)
        for yards in range(3)
        for team in "AB"
    ]
    totals = export_raw_json(make_df(spark, "plays", rows[::-1]), lake)
    assert to_tuples(totals.select("plays", "total_yards")) == [(3, 3)] * 2
    payloads = [
        json.loads(content) for content in read_landed_files(spark, lake).values()
    ]
    assert [[play["yardsGained"] for play in payload] for payload in payloads] == [
        [0, 1, 2]
    ] * 2


def test_ingest_lists_only_partitions_in_request_grid(
    spark, lake, either_writer, monkeypatch
):
    land_raw_files(
        spark,
        lake,
        make_raw_file("[1]"),
        make_raw_file("[1]", season=2023),
        make_raw_file("[1]", week=9),
    )
    listed_paths = []
    original_load = DataFrameReader.load
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda self, paths: listed_paths.extend(paths) or original_load(self, paths),
    )
    run = ingest(
        lake, make_request_grid(spark, [1, 2]), make_df(spark, "api_responses", [])
    )
    assert run.tally == {"success": 0, "skipped": 1, "empty": 0, "failed": 1}
    assert set(listed_paths) <= {lake.path("raw/year=2024/week=1")}


def test_local_file_names_are_ascii_for_locale_independence(spark, lake):
    land_raw_files(spark, lake, make_raw_file("[1]", "Zürich 🏈"))
    (name,) = read_data_files(lake.root, "*")
    assert name.isascii()
    assert read_landed_files(spark, lake) == {key_for(2024, 1, "Zürich 🏈"): "[1]"}


def test_landing_skips_external_file_with_unescaped_name(spark, lake):
    external_file = Path(lake.path(key_for(2024, 1, "Zürich")))
    external_file.parent.mkdir(parents=True)
    external_file.write_text("[1]")
    assert (
        land_raw_files(
            spark, lake, make_raw_file("[2]", "Zürich"), make_raw_file("[3]", "ü" * 100)
        )
        == 1
    )
    assert sorted(read_landed_files(spark, lake).values()) == ["[1]", "[3]"]


def test_landing_prevents_path_traversal(spark, lake, tmp_path):
    keys = ["../outside.json", "/outside.json", "raw/../../outside.json"]
    land_raw_files(
        spark, lake, *({**make_raw_file("[]"), "object_key": key} for key in keys)
    )
    assert [name.split("/")[0] for name in read_data_files(tmp_path, "*.json")] == [
        "lake"
    ] * 3


def test_first_terminal_response_determines_outcome(spark, lake):
    one_play = [make_source_play()]
    two_plays = [make_source_play(), make_source_play()]
    responses = [
        make_response(None, week=1, http_status=429),
        make_response('[{"id": "1"', week=1, attempt=2),
        make_response('[{"gameId":1,"id":"a"}],"x":1', week=1, attempt=2),
        make_response(two_plays, week=1, attempt=3),
        make_response(one_play, week=1, attempt=4),
        make_response("no game", week=2, http_status=404),
        make_response([], week=3),
        make_response(None, week=4, http_status=None),
        make_response(one_play, week=4, attempt=6),
        make_response(one_play, week=5, run_no=2),
        make_response(one_play, week=16),
    ]
    run = ingest(
        lake,
        make_request_grid(spark, range(1, 6)),
        make_df(spark, "api_responses", responses * 2),
    )
    assert sorted(
        to_tuples(run.outcomes.select("week", "outcome", "attempt", "plays_landed"))
    ) == [
        (1, "success", 3, 2),
        (2, "empty", 1, None),
        (3, "empty", 1, None),
        (4, "failed", None, None),
        (5, "failed", None, None),
    ]
    assert run.tally == {"success": 1, "skipped": 0, "empty": 2, "failed": 2}
    assert read_data_files(lake.root, "*") == {
        key_for(2024, 1, "A"): json.dumps(two_plays).encode()
    }


def test_payload_lands_as_single_line_with_values_unchanged(spark, lake):
    plays = [make_source_play(play_text='two  spaces,\n  "quotes" and 🏈', ppa=0.1)]
    response = make_response(json.dumps(plays, indent=2, ensure_ascii=False))
    ingest(
        lake, make_request_grid(spark, [1]), make_df(spark, "api_responses", [response])
    )
    (content,) = read_landed_files(spark, lake).values()
    assert "\n" not in content
    assert json.loads(content) == plays


def test_rerun_rewrites_incomplete_files_and_skips_complete_ones(spark, lake):
    land_raw_files(spark, lake, make_raw_file("[1]"))
    partition_dir = Path(lake.path("raw/year=2024/week=2"))
    partition_dir.mkdir()
    (partition_dir / ".unfinished.tmp").write_text("[{")
    (partition_dir / "A_plays.json").touch()
    responses = [make_response("[2]", week=week, run_no=2) for week in (1, 2)]
    run = ingest(
        lake,
        make_request_grid(spark, [1, 2]),
        make_df(spark, "api_responses", responses),
        run_no=2,
    )
    assert run.tally == {"success": 1, "skipped": 1, "empty": 0, "failed": 0}
    assert read_landed_files(spark, lake) == {
        key_for(2024, 1, "A"): "[1]",
        key_for(2024, 2, "A"): "[2]",
    }


def test_single_pull_can_be_previewed(spark, lake, caplog):
    team = "Old [Mill] A&M"
    plays = [
        {**make_source_play(yards_gained=yards), "airYards": 1} for yards in range(5)
    ]
    land_raw_files(
        spark,
        lake,
        make_raw_file(plays, team),
        make_raw_file([make_source_play()], "B"),
    )
    preview_df = pulls.preview_pull(spark, lake, 2024, 1, team)
    assert to_tuples(preview_df.select("yards_gained", "total_plays")) == [
        (0, 5),
        (1, 5),
        (2, 5),
    ]
    assert ("airYards", "bigint") in pulls.read_pull_with_inferred_schema(
        spark, lake, 2024, 1, team
    ).dtypes
    assert pulls.preview_pull(spark, lake, 2024, 2, team) is None
    assert "Not found" in caplog.text


@pytest.mark.parametrize(
    ("answers", "pauses"),
    [
        ([ApiResponse(200, "[]")], []),
        ([ApiResponse(404)], []),
        (
            [
                ApiResponse(429, retry_after=7),
                ApiResponse(429),
                ApiResponse(200, "[1]"),
            ],
            [7, 4],
        ),
        (
            [ApiResponse(200, "[1"), ApiResponse(failure="timeout"), ApiResponse(403)],
            [2, 4],
        ),
        ([ApiResponse(503)] * 5, [2, 4, 8, 16]),
    ],
)
def test_request_retries_with_backoff_until_terminal_response(answers, pauses):
    sent_requests, sleep_durations = [], []

    def fake_get(request):
        sent_requests.append(request)
        return answers[len(sent_requests) - 1]

    source = SourceApi(
        API_URL, "made-up-token", get=fake_get, sleep=sleep_durations.append
    )
    assert len(list(source.tries("A&M", 2024, 3))) == len(answers)
    assert sleep_durations == [source.pause_seconds, *pauses]
    assert sent_requests[0].full_url.endswith("year=2024&week=3&team=A%26M")
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-token"
    assert "made-up-token" not in repr(source)


def test_fetch_pending_skips_already_landed_files(spark, lake):
    land_raw_files(spark, lake, make_raw_file("[1]"))
    source = SourceApi(
        API_URL, connections=2, pause_seconds=0, get=lambda _: ApiResponse(200, "[2]")
    )
    requests = make_request_grid(spark, [1, 2, 3])
    responses = fetch_pending(lake, requests, source)
    assert sorted(row.week for row in responses.collect()) == [2, 3]
    assert ingest(lake, requests, responses).tally["success"] == 2

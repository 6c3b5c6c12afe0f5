"""Test that streaming matches batch results regardless of arrival order, restarts and replays."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from playlake.frames import create_small_df
from playlake.jobs import convert
from playlake.operators import activity as windows
from playlake.operators.game_stats import compute_team_game_stats
from playlake.plans import sql
from playlake.plans.catalog import QUERIES
from playlake.sources import landing
from playlake.sources.tables import stream_plays
from playlake.streaming import activity, current, runs
from playlake.streaming.convert import start_conversion
from tests.helpers import (
    arrow_table,
    assert_same_table,
    read_data_files,
    make_source_play,
    make_df,
    make_play,
    make_raw_file,
    to_tuples,
    utc,
)

PLAY_STREAMS = [
    "stream_latest_plays",
    "stream_team_game_stats",
    "stream_live_scoreboard",
    "stream_play_windows",
    "stream_game_sessions",
    "stream_match_double_pulls",
]


@pytest.fixture
def arrive(tmp_path):
    """Return a function that atomically adds a file to the plays table in ``tmp_path``."""
    table_dir = tmp_path / "plays.parquet"
    table_dir.mkdir()

    def add_file(table):
        pq.write_table(table, tmp_path / "unfinished")
        (tmp_path / "unfinished").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    return add_file


def delete_last_commit(lake):
    """Force a stream to replay its last micro-batch, as if it had crashed just before committing."""
    (commits_dir,) = Path(lake.path("checkpoints")).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_window_activity_deduplicates_plays_without_exploding_per_window(
    spark, monkeypatch
):
    copies = [
        (0, None, True),
        (2, True, False),
        (2, False, True),
        (3, True, None),
        (8, True, True),
    ]
    schema = {"game_id": "bigint", "play_id": "string", "slot": "bigint"}
    schema |= {"is_scoring": "boolean", "is_big": "boolean"}
    slots_df = create_small_df(
        spark, [(1, str(i), *copy) for i in range(100) for copy in copies], schema
    )
    monkeypatch.setattr(windows, "windows_over", Mock(wraps=windows.windows_over))
    actual_df = windows.aggregate_window_activity(slots_df).drop(
        "window_start", "window_end"
    )

    expected = []
    for start_slot in range(-3, 9):
        if window_flags := [
            copy[1:] for copy in copies if start_slot <= copy[0] < start_slot + 4
        ]:
            expected.append(
                (
                    start_slot,
                    1,
                    100,
                    *(100 * any(flags) for flags in zip(*window_flags, strict=True)),
                )
            )
    assert sorted(to_tuples(actual_df)) == expected
    assert all(
        call.args[0].count() < 10 for call in windows.windows_over.call_args_list
    )


def test_each_file_is_converted_exactly_once(spark, lake):
    def land_and_convert(*files):
        landing.land_files(make_df(spark, "raw_files", files), lake)
        start_conversion(landing.stream_files(spark, lake, 1), lake).awaitTermination()

    # The truncated JSON file is synthetic test data.
    land_and_convert(
        make_raw_file([make_source_play(), make_source_play()]),
        make_raw_file("[{", week=2),
    )
    delete_last_commit(lake)
    land_and_convert(make_raw_file([make_source_play()], week=3))
    counts_df = lake.read_processed(spark).groupBy("week").count()
    with pytest.raises(ValueError, match="conversion stream"):
        convert.convert(spark, lake, season=2024)
    assert sorted(to_tuples(counts_df)) == [(1, 2), (2, 1), (3, 1)]


def test_stream_counts_each_appended_record_once(spark, lake):
    teams_df = make_df(spark, "teams", [])
    for week in (1, 2):
        landing.land_files(
            make_df(
                spark, "raw_files", [make_raw_file([make_source_play()] * 3, week=week)]
            ),
            lake,
        )
        plays_df = convert.append_to_plays_table(
            landing.read_files(spark, lake), teams_df, lake
        )
        streamed_df = QUERIES["stream_team_game_stats"](spark, lake.tables, lake.root)
        assert plays_df.count() == 3 * week
        assert_same_table(streamed_df, compute_team_game_stats(plays_df))


def test_state_is_compacted_and_lookups_prune_partitions(spark, lake):
    def append_and_look_up(game_id):
        batch_df = create_small_df(spark, [(game_id,)], {"game_id": "bigint"})
        batch_df = batch_df.withColumn("bucket", runs.game_bucket())
        return runs.append_state(batch_df, lake.root, ["game_id"], "bucket").look_up(
            batch_df
        )

    for batch_id in range(20):
        append_and_look_up(batch_id % 2 * 10_000)
    files = sorted(read_data_files(lake.root))
    assert [name.partition("/")[0] for name in files] == ["bucket=0", "bucket=2"]
    Path(lake.path(files[1])).write_text(
        "made-up damage, which any reader would trip over"
    )
    assert append_and_look_up(0).count() == 11


def test_small_week_writes_one_file_regardless_of_state_partitioning(
    spark, lake, tmp_path, arrive
):
    arrive(arrow_table("plays", [make_play(game_id=game_id) for game_id in range(50)]))
    current.start_team_game_stats(
        stream_plays(spark, str(tmp_path)), lake
    ).awaitTermination()
    assert len(read_data_files(current.team_game_stats_table(spark, lake).path)) == 1


def test_scoreboard_publishes_only_games_with_newer_plays(
    spark, lake, tmp_path, arrive
):
    for game_1_play, game_2_play in ((5, 5), (2, 6)):
        rows = [
            make_play(game_id=1, play_number=game_1_play),
            make_play(game_id=2, play_number=game_2_play),
        ]
        arrive(arrow_table("plays", rows))
        current.start_scoreboard(
            stream_plays(spark, str(tmp_path)), lake
        ).awaitTermination()
    updates_df = (
        current.scoreboard_updates(spark, lake)
        .read()
        .select("batch", "game_id", "play_number")
    )
    assert sorted(to_tuples(updates_df)) == [(0, 1, 5), (0, 2, 5), (1, 2, 6)]


def test_late_play_merges_two_sessions_in_running_stream(spark, lake, tmp_path, arrive):
    def ingest_and_get_session_sizes(*minutes):
        arrive(
            arrow_table(
                "plays",
                [
                    make_play(wallclock=utc(2024, 9, 1, 12, minute))
                    for minute in minutes
                ],
            )
        )
        query.processAllAvailable()
        return [
            row.plays for row in activity.sessions_table(spark, lake).read().collect()
        ]

    query = activity.start_game_sessions(
        stream_plays(spark, str(tmp_path)), lake, "1 second"
    )
    try:
        assert ingest_and_get_session_sizes(0, 30) == [1, 1]
        assert ingest_and_get_session_sizes(15) == [3]
    finally:
        query.stop()

"""Tests for incremental table updates, including recovery from mid-job failures."""

import re

import pytest

from playlake.frames import create_small_df
from playlake.jobs import incremental
from playlake.sources import keyed_table, storage
from playlake.sources.keyed_table import KeyedTable, filter_by_keys
from tests.helpers import (
    read_data_files,
    make_source_play,
    make_df,
    make_play,
    make_raw_file,
    to_tuples,
    utc,
)

COLUMNS = {"key": "bigint", "version": "int", "part": "int"}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, COLUMNS)


@pytest.fixture
def table(spark, lake, rows):
    seeded_table = KeyedTable(spark, lake.path("table"), COLUMNS, ["key"], ["part"])
    seeded_table.overwrite(rows((1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 1, 3)))
    return seeded_table


def test_merge_rewrites_only_affected_partitions(table, rows):
    unaffected_files = read_data_files(f"{table.path}/part=3")
    changes = rows((1, 2, 1), (3, 2, 1), (4, 1, 9), (5, 0, 4))
    assert table.merge(changes, "version") == (1, 2)
    assert sorted(to_tuples(table.read())) == [
        (1, 2, 1),
        (2, 1, 1),
        (3, 2, 1),
        (4, 1, 3),
        (5, 0, 4),
    ]
    assert read_data_files(f"{table.path}/part=3") == unaffected_files

    files_after_merge = read_data_files(table.path)
    assert table.merge(changes, "version") == (0, 0)
    assert read_data_files(table.path) == files_after_merge


def test_update_rewrites_one_file_and_insert_rewrites_none(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHUNK_ROWS", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table.overwrite(rows(*((key, 1, 1) for key in range(80))))
    initial_files = read_data_files(table.path)
    assert table.merge(rows((33, 2, 1)), "version") == (0, 1)
    files_after_update = read_data_files(table.path)
    assert (
        len(initial_files) == len(files_after_update) == 8
        and len(initial_files.items() & files_after_update.items()) == 7
    )

    assert table.merge(rows(*((key, 1, 1) for key in range(80, 100))), "version") == (
        20,
        0,
    )
    assert files_after_update.items() < read_data_files(table.path).items()
    assert sorted(to_tuples(table.read())) == [
        (key, 1 + (key == 33), 1) for key in range(100)
    ]


@pytest.mark.parametrize("marker", ["complete", "applied"])
def test_merge_can_be_retried_after_crash(table, rows, monkeypatch, marker):
    original_touch = storage.touch
    changes = rows((3, 2, 1), (5, 1, 7))

    def crash_at_marker(spark, path):
        if path.endswith(marker):
            raise SimulatedCrash
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "touch", crash_at_marker)
        table.merge(changes, "version")
    table.merge(changes, "version")
    table.merge(rows((5, 2, 1)), "version")
    assert sorted(to_tuples(table.read())) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 2, 1),
        (4, 1, 3),
        (5, 2, 1),
    ]


def test_partially_written_partition_is_recovered(table, rows, monkeypatch):
    original_write = KeyedTable._write
    changes = rows((1, 2, 1))

    def write_one_row_and_crash(self, df, path, keep_other_chunks=False):
        if path != table.path:
            return original_write(self, df, path)
        original_write(self, df.where("key = 1"), path, keep_other_chunks)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "_write", write_one_row_and_crash)
        table.replace(changes)
    table.replace(changes)
    assert sorted(to_tuples(table.read())) == [
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 2),
        (4, 1, 3),
    ]


@pytest.mark.parametrize("listed", [2, 100])
def test_filter_by_keys_handles_null_and_full_bigint_range(rows, monkeypatch, listed):
    monkeypatch.setattr(keyed_table, "_MAX_LISTED", listed)
    lookup_keys = [None, -(2**63), -1, 5, 2**63 - 1]
    stored_df = rows(*((key, 1, 1) for key in [*lookup_keys, 0, 6, 2**62]))
    matched_df = filter_by_keys(
        stored_df, rows(*((key, 0, 0) for key in lookup_keys * 2)).select("key")
    )
    assert [row.key for row in matched_df.orderBy("key").collect()] == lookup_keys


def test_raw_files_update_only_plays_that_landed_earlier(spark, lake):
    existing_plays = [
        make_play(play_id="old"),
        make_play(play_id="same", landed_at=utc(2024, 9, 9)),
    ]
    incremental.seed_merged_plays(make_df(spark, "plays", existing_plays), lake)
    source_plays = [
        make_source_play(play_id=play_id, yards_gained=9)
        for play_id in ("old", "same", "new", None)
    ]
    files = make_df(
        spark,
        "raw_files",
        [make_raw_file(source_plays, week=2, landed_at=utc(2024, 9, 9))],
    )
    for expected in (
        incremental.MergeResult(1, 1, 1),
        incremental.MergeResult(0, 0, 1),
    ):
        assert incremental.merge_raw_files(files, lake) == expected
        merged = incremental.merged_plays_table(spark, lake).read()
        assert sorted(
            to_tuples(merged.select("play_id", "week", "yards_gained", "merge_action"))
        ) == [
            ("new", 2, 9, "inserted"),
            ("old", 2, 9, "updated"),
            ("same", 1, 4, "kept"),
        ]


def test_seeding_and_merging_each_shuffle_stored_plays_once(
    spark, lake, monkeypatch, capsys
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100m")
    original_write = KeyedTable._write
    shuffle_counts = []

    def count_shuffles_and_write(self, df, *args, **kwargs):
        df.explain()
        plan_above_scan = re.split("Scan ", capsys.readouterr().out)[0]
        shuffle_counts.append(plan_above_scan.count("Exchange "))
        return original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "_write", count_shuffles_and_write)
    incremental.seed_merged_plays(
        make_df(spark, "plays", [make_play(play_id="old"), make_play()]), lake
    )
    late_file = make_raw_file(
        [make_source_play(play_id="old")], landed_at=utc(2024, 9, 9)
    )
    assert (
        incremental.merge_raw_files(
            make_df(spark, "raw_files", [late_file]), lake
        ).updated
        == 1
    )
    assert shuffle_counts == [1, 1, 0]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "100m"


def test_refresh_replaces_whole_games_and_is_idempotent(spark, lake):
    initial_plays = [
        make_play(game_id=game_id, play_id="p", season=2020 + game_id)
        for game_id in (1, 2, 3)
    ]
    late_plays = [
        make_play(game_id=1, play_id="p", season=2021, offense="B"),
        make_play(game_id=2, play_id="p", season=2022, down=None),
    ]
    incremental.seed_current_stats(make_df(spark, "plays", initial_plays), lake)
    plays_df = make_df(spark, "plays", initial_plays + late_plays)
    late_df = make_df(spark, "plays", late_plays)
    for _ in range(2):
        assert incremental.refresh_stats(plays_df, late_df, lake) == 2
        stats = (
            incremental.current_stats_table(spark, lake)
            .read()
            .select("game_id", "team", "refreshed")
        )
        assert sorted(to_tuples(stats)) == [(1, "B", True), (3, "A", False)]

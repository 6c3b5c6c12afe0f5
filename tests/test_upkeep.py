"""Test in-season lake maintenance: incremental updates and compaction."""

import pytest
from pyspark.sql import functions as F

from playlake.jobs import compact, update
from playlake.jobs.stages import run_update
from playlake.plans.loading import incremental_lake_update
from playlake.schemas import PROCESSED_SCHEMA, WEEK_KEY
from playlake.sources import landing, storage
from playlake.sources.lake import write_table
from playlake.sources.tables import read_plays
from tests.helpers import (
    assert_same_table,
    read_data_files,
    make_source_play,
    make_df,
    make_play,
    make_raw_file,
    make_response,
    make_tracked_teams,
    to_tuples,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate abrupt process termination."""


def crash_at_marker(monkeypatch, marker):
    original_touch = storage.touch

    def crash_or_touch(spark, path):
        if marker in path:
            raise SimulatedCrash
        original_touch(spark, path)

    monkeypatch.setattr(storage, "touch", crash_or_touch)


@pytest.fixture
def tables(tmp_path):
    # The truncated JSON file is synthetic test data.
    return write_tables(
        tmp_path,
        teams=make_tracked_teams("A", "Zürich 100%"),
        raw_files=[
            make_raw_file([make_source_play()]),
            make_raw_file([make_source_play()], week=2),
            make_raw_file("[{", week=3),
        ],
        api_responses=[
            make_response(
                [make_source_play(), make_source_play(offense="B")], team="Zürich 100%"
            ),
            make_response([make_source_play(game_id=2, down=None)], week=4, run_no=2),
        ],
    )


FIRST_LOAD = [
    (0, 2024, 1, 1, 1, 1, 1, 1, 4),
    (0, 2024, 2, 1, 1, 1, 1, 1, 4),
    (0, 2024, 3, 1, 1, 0, 0, 0, 0),
]


@pytest.mark.parametrize("through_spark", [False, True])
def test_ledger_records_each_incremental_load(
    spark, lake, tables, monkeypatch, through_spark
):
    if through_spark:
        monkeypatch.setattr(landing, "_task_location", lambda spark, lake: None)
    incremental_loads = [
        (1, 2024, 1, 1, 2, 2, 2, 3, 12),
        (2, 2024, 4, 1, 1, 0, 0, 0, 0),
    ]
    assert (
        sorted(to_tuples(incremental_lake_update(spark, tables, lake.root)))
        == FIRST_LOAD + incremental_loads
    )
    files_before_rerun = read_data_files(lake.path("updates"))
    run_update(spark, lake, tables, 1).raise_if_failed()
    assert read_data_files(lake.path("updates")) == files_before_rerun


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    spark, lake, small_dir
):
    target_bytes = 200_000
    plays_df = (
        read_plays(spark, small_dir)
        .drop(*WEEK_KEY)
        .selectExpr("*", "2024 season", "1 week")
    )
    plays_df = plays_df.repartition(60).unionByName(
        make_df(spark, "plays", [make_play(week=2)])
    )
    write_table(
        plays_df.select(*PROCESSED_SCHEMA), lake.processed, WEEK_KEY, rebalance=False
    )
    week_2_files = read_data_files(f"{lake.processed}/season=2024/week=2")

    summary = compact.compact(spark, lake, target_bytes).where("week = 1").first()
    file_sizes = [
        *map(len, read_data_files(f"{lake.processed}/season=2024/week=1").values())
    ]
    assert len(file_sizes) > 2 and all(
        target_bytes / 4 <= size <= 2 * target_bytes for size in file_sizes
    )
    assert summary[-3:] == (60, len(file_sizes), sum(file_sizes))
    assert read_data_files(f"{lake.processed}/season=2024/week=2") == week_2_files
    assert_same_table(lake.read_processed(spark), plays_df.select(*PROCESSED_SCHEMA))

    compacted_files = read_data_files(lake.processed)
    compact.compact(spark, lake, target_bytes)
    assert read_data_files(lake.processed) == compacted_files


@pytest.mark.parametrize("marker", ["complete", "applied"])
def test_compaction_recovers_after_crash(spark, lake, monkeypatch, marker):
    plays_df = make_df(spark, "plays", [make_play()] * 4).select(*PROCESSED_SCHEMA)
    write_table(plays_df, lake.processed, WEEK_KEY, rebalance=False)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_marker(patch, marker)
        compact.compact(spark, lake)
    if marker == "applied":
        write_table(
            plays_df.limit(1), lake.processed, WEEK_KEY, keep_other_partitions=True
        )
    next_load_df = make_df(spark, "plays", [make_play()]).select(*PROCESSED_SCHEMA)
    write_table(next_load_df, lake.processed, WEEK_KEY, append=True)
    assert to_tuples(
        compact.compact(spark, lake).select("row_count", "files_after")
    ) == [(5, 1)]


def write_file_per_game(spark, lake, num_games, plays_per_game, weeks=1):
    """Write one file per game to the processed table, assigning weeks round-robin; return the rows."""
    keys_df = spark.range(
        0, num_games * plays_per_game, numPartitions=num_games
    ).selectExpr(
        f"id DIV {plays_per_game} AS game_id",
        f"int(id DIV {plays_per_game} % {weeks}) AS week",
        "sha2(string(id), 256) AS play_id",
    )
    template_df = make_df(spark, "plays", [make_play()]).drop(*keys_df.columns)
    plays_df = keys_df.crossJoin(F.broadcast(template_df)).select(*PROCESSED_SCHEMA)
    write_table(plays_df, lake.processed, WEEK_KEY, rebalance=False)
    return plays_df


@pytest.mark.parametrize("games", [10, 30])
def test_compaction_task_input_does_not_exceed_target_size(
    spark, lake, monkeypatch, games
):
    target_bytes, bytes_per_task = 200_000, []

    def measure_and_write(df, *args, **kwargs):
        splits_df = df.selectExpr(
            "spark_partition_id() task",
            "input_file_name() file",
            "input_file_block_length() bytes",
        )
        bytes_per_task.extend(
            to_tuples(splits_df.distinct().groupBy("task").sum("bytes"))
        )
        return write_table(df, *args, **kwargs)

    plays_df = write_file_per_game(spark, lake, games, 500)
    monkeypatch.setattr(compact, "write_table", measure_and_write)
    assert (
        1 < compact.compact(spark, lake, target_bytes).first().files_after <= games / 3
    )
    # Shuffled rows have no input file, so Spark reports their block length as -1.
    assert bytes_per_task and all(
        0 < size <= target_bytes for _, size in bytes_per_task
    )
    compacted_df = spark.read.parquet(lake.processed)
    assert (
        compacted_df.select("game_id", "_metadata.file_path").distinct().count()
        == games
    )
    assert_same_table(lake.read_processed(spark), plays_df)


def test_compaction_splits_file_with_single_large_row_group(spark, lake):
    target_bytes = 100_000
    plays_df = write_file_per_game(spark, lake, 1, 10_000)
    compact.compact(spark, lake, target_bytes)
    file_sizes = [*map(len, read_data_files(lake.processed).values())]
    assert len(file_sizes) > 2 and all(
        target_bytes / 4 <= size <= 2 * target_bytes for size in file_sizes
    )
    assert_same_table(lake.read_processed(spark), plays_df)


def test_compaction_batches_partitions_and_preserves_spark_conf(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(compact, "_WEEKS_PER_WRITE", 2)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    plays_df = write_file_per_game(spark, lake, 10, 3, weeks=5)
    original_conf = spark.conf.getAll
    summary_df = compact.compact(spark, lake).select(
        "row_count", "files_before", "files_after"
    )
    assert to_tuples(summary_df) == [(6, 2, 1)] * 5
    assert spark.conf.getAll == original_conf
    assert_same_table(lake.read_processed(spark), plays_df)

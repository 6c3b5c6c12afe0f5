"""Test converting raw files to tables and exporting them back. All malformed JSON is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from playlake.jobs import convert
from playlake.jobs.extracts import export_raw_json
from playlake.schemas import PROCESSED_SCHEMA, SOURCE_COLUMNS
from playlake.sources import landing
from playlake.sources.lake import Lake, write_table
from playlake.sources.tables import read_plays
from tests.helpers import (
    read_data_files,
    make_source_play,
    make_df,
    make_play,
    make_raw_file,
    records,
    make_tracked_teams,
    to_tuples,
    utc,
)


def make_raw_files_df(spark, *files):
    return make_df(spark, "raw_files", files)


def test_converts_large_landing_zone_in_batches(spark, lake, monkeypatch):
    monkeypatch.setattr(convert, "FILES_PER_PASS", 1)
    convert.write_processed(make_df(spark, "plays", [make_play(week=9)]), lake)
    files = [make_raw_file([make_source_play()], week=week) for week in (1, 2)]
    files.append(
        {**make_raw_file("[{"), "object_key": "raw/year=2024/week=02/B_plays.json"}
    )
    landing.land_files(make_raw_files_df(spark, *files), lake)
    assert convert.convert(spark, lake) == convert.ConversionResult(
        rows=3, unparsable_files=1
    )
    assert to_tuples(convert.verify_processed_table(spark, lake)) == [
        (2024, 1, 1),
        (2024, 2, 2),
    ]


def test_conversion_counts_rows_and_unparsable_files(spark, lake):
    contents = [
        [make_source_play(), make_source_play()],
        '[{"id": "1"}, {"id"',
        "[1]",
        "[]",
        " ",
    ]
    files = [make_raw_file(content, f"Team {i}") for i, content in enumerate(contents)]
    files.append({**files[0], "object_key": "raw/year=2024/week=1/A_plays.json.tmp"})
    landing.land_files(make_raw_files_df(spark, *files), lake)
    assert convert.convert(spark, lake) == convert.ConversionResult(
        rows=4, unparsable_files=2
    )
    null_row = (*[None] * len(SOURCE_COLUMNS), 2024, 1)
    assert to_tuples(lake.read_processed(spark)).count(null_row) == 2
    (file_path,) = read_data_files(lake.processed)
    assert file_path.startswith("season=2024/week=1/") and file_path.endswith(
        ".snappy.parquet"
    )


def test_season_conversion_fully_overwrites_only_that_season(spark, lake):
    stale_rows = [
        make_play(season=2023),
        make_play(season=2024, week=1),
        make_play(season=2024, week=9),
    ]
    convert.write_processed(make_df(spark, "plays", stale_rows), lake)
    files_before = read_data_files(f"{lake.processed}/season=2023")
    files = [
        make_raw_file([make_source_play(), make_source_play()], season=season)
        for season in (2023, 2024)
    ]
    landing.land_files(make_raw_files_df(spark, *files), lake)
    convert.convert(spark, lake, season=2024)
    assert to_tuples(convert.verify_processed_table(spark, lake)) == [
        (2023, 1, 1),
        (2024, 1, 2),
    ]
    assert read_data_files(f"{lake.processed}/season=2023") == files_before


def test_verification_rejects_schema_mismatch(spark, lake):
    plays_df = (
        make_df(spark, "plays", [make_play()]).select(*PROCESSED_SCHEMA).drop("ppa")
    )
    write_table(plays_df, lake.processed, ["season", "week"])
    with pytest.raises(ValueError, match="has the columns"):
        convert.verify_processed_table(spark, lake)


def test_quarantine_preserves_valid_records_from_same_file(spark, lake):
    elements = [
        make_source_play(),
        make_source_play(down="2"),
        make_source_play(game_id="1"),
        make_source_play(play_id=None),
    ]
    files_df = make_raw_files_df(
        spark,
        make_raw_file(elements),
        make_raw_file("[{", "B"),
        make_raw_file("[]", "C"),
    )
    summary_df = (
        convert.convert_with_quarantine(files_df, lake)
        .orderBy("object_key")
        .drop("object_key")
    )
    zeros = (0, 0, 0, 0)
    assert to_tuples(summary_df) == [
        ("parsed", 4, 1, 1, 2),
        ("unparsable", *zeros),
        ("empty", *zeros),
    ]
    assert {row.down for row in lake.read_processed(spark).collect()} == {1, None}
    quarantine_df = spark.read.parquet(lake.path("quarantine/records"))
    quarantined_by_reason = dict(to_tuples(quarantine_df.select("reason", "record")))
    assert (
        json.loads(quarantined_by_reason.pop("gameId is not an integer")) == elements[2]
    )
    assert json.loads(quarantined_by_reason.pop("id is missing")) == elements[3]
    assert quarantined_by_reason == {"not a JSON array of objects": "[{"}


def test_record_ids_follow_ingestion_order(spark, lake):
    def make_team_file(team, day, *play_ids):
        elements = [make_source_play(play_id=play_id) for play_id in play_ids]
        return make_raw_file(elements, team, landed_at=utc(2024, 9, day))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    malformed_file = make_raw_file("[{", "C", landed_at=utc(2024, 9, 4))
    files = [
        make_team_file("A", 3, "e"),
        make_team_file("Un listed", 2, "d", "c"),
        make_team_file("Snake_Case U", 2, "b", "a"),
    ]
    teams_df = make_df(spark, "teams", make_tracked_teams("A", "Snake_Case U"))
    plays_df = convert.append_to_plays_table(
        make_raw_files_df(spark, malformed_file, *files), teams_df, lake
    )
    assert to_tuples(
        plays_df.orderBy("record_id").select("pulled_team", "play_id")
    ) == [
        ("Snake_Case U", "b"),
        ("Snake_Case U", "a"),
        ("Un listed", "d"),
        ("Un listed", "c"),
        ("A", "e"),
        ("C", None),
    ]
    assert plays_df.select("record_id").distinct().count() == 6


def test_record_ids_are_stable_across_repartitioning_and_retries(
    spark, crowd, tmp_path, monkeypatch
):
    files = [
        make_raw_file([make_source_play(), make_source_play()], f"Team {i:02d}")
        for i in range(12)
    ]
    teams_df = make_df(spark, "teams", [])
    expected_df = convert.append_to_plays_table(
        make_raw_files_df(spark, *files), teams_df, Lake(f"{tmp_path}/once")
    )

    crowd(3)
    retry_lake = Lake(f"{tmp_path}/stepwise")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(convert, "number_records", lambda *_: 1 / 0)
        convert.append_to_plays_table(
            make_raw_files_df(spark, *files[:5]), teams_df, retry_lake
        )
    result_df = convert.append_to_plays_table(
        make_raw_files_df(spark, *files).repartition(5), teams_df, retry_lake
    )
    assert to_tuples(result_df.orderBy("record_id")) == to_tuples(
        expected_df.orderBy("record_id")
    )


def test_export_writes_large_pull_to_single_file_and_rejects_overwrite(spark, lake):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    single_play_df = make_df(
        spark, "plays", [make_play(play_text='a text with {"gameId":1} in it')]
    )
    record_id_col = F.explode(F.sequence(F.lit(20_001), F.lit(1)).cast("array<bigint>"))
    plays_df = single_play_df.withColumn("record_id", record_id_col).withColumn(
        "game_id", F.col("record_id")
    )
    assert to_tuples(export_raw_json(plays_df, lake).select("plays", "games")) == [
        (20_001, 20_001)
    ]
    (content,) = read_data_files(lake.root, "*").values()
    assert [record["gameId"] for record in json.loads(content)] == list(
        range(1, 20_002)
    )
    with pytest.raises(FileExistsError):
        export_raw_json(single_play_df, lake)


def test_export_and_conversion_round_trip_is_lossless(spark, lake, odd_dir):
    plays_df = read_plays(spark, odd_dir).where(~F.col("pulled_team").contains("/"))
    export_raw_json(plays_df, lake)
    files_df = landing.read_files(spark, lake).withColumn(
        "landed_at", F.lit(utc(2026, 1, 1))
    )
    round_trip_df = convert.append_to_plays_table(
        files_df, make_df(spark, "teams", []), lake
    )

    def collect_in_pull_order(df):
        pull_key_cols = ["season", "week", "pulled_team"]
        return to_tuples(
            df.orderBy(*pull_key_cols, "record_id").select(
                *pull_key_cols, *SOURCE_COLUMNS
            )
        )

    assert collect_in_pull_order(round_trip_df) == collect_in_pull_order(plays_df)

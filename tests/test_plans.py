"""Tests for physical plan properties that affect scalability."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playlake.jobs.convert import write_processed
from playlake.operators import copies, ingest, previews, skew
from playlake.plans.catalog import QUERIES
from playlake.sources.tables import read_api_responses
from tests.helpers import make_df, make_play, to_tuples


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "column_null_rates": 1,
        "dictionary_rule_violations": 1,
        "game_results": 1,
        "line_scores": 1,
        "drive_summaries": 1,
        "game_matchup_edges": 1,
        "lead_changes": 1,
        "player_box_scores": 1,
        "play_revision_history": 1,
        "red_zone_efficiency": 2,
        "points_off_turnovers": 2,
    }.items(),
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, tiny_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Pandas|Join|Cartesian|SinglePartition", plan)


def test_week_filter_prunes_processed_table_partitions(spark, lake, plan_of):
    write_processed(make_df(spark, "plays", [make_play(), make_play(week=2)]), lake)
    plan = plan_of(previews.preview_plays(lake.read_processed(spark), 2024, 2))
    assert re.search(
        r"PartitionFilters: \[[^]]*season#\d+ = 2024[^]]*week#\d+ = 2", plan
    )


def test_deduplicate_sorts_once_with_bounded_partitions(spark, plan_of, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    deduped_df = copies.deduplicate(
        make_df(spark, "plays", [make_play() for _ in range(500)] * 2)
    )
    assert re.findall(r"\b(Sort|Exchange) ", plan_of(deduped_df)) == [
        "Sort",
        "Exchange",
    ]
    partition_sizes = dict(
        to_tuples(deduped_df.groupBy(F.spark_partition_id()).sum("copies"))
    ).values()
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 100


def test_deduplicates_across_weeks_and_in_skewed_games(spark, crowd):
    crowd(5)
    weeks_by_game = {1: [3, 3, 2], 2: [1, None], 3: [1] * 9, 4: [1, 1]}
    rows = [
        make_play(game_id=game_id, play_id="p", week=week)
        for game_id in weeks_by_game
        for week in weeks_by_game[game_id]
    ]
    deduped_df = copies.deduplicate(make_df(spark, "plays", rows)).select(
        "record_id", "week", "copies"
    )
    latest_record_ids = {row["game_id"]: row["record_id"] for row in rows}
    assert sorted(to_tuples(deduped_df)) == [
        (latest_record_ids[game_id], weeks[-1], len(weeks))
        for game_id, weeks in weeks_by_game.items()
    ]


@pytest.mark.parametrize(
    ("successes", "join"),
    [
        (10, "BroadcastHashJoin .*BuildRight"),
        (skew.MAX_BROADCAST_ROWS + 1, "SortMergeJoin"),
    ],
)
def test_payloads_are_never_broadcast(spark, tiny_dir, plan_of, successes, join):
    outcomes = spark.range(10**9).selectExpr(
        "id AS response_id", "string(id) AS object_key", "'success' AS outcome"
    )
    files = ingest.build_landing_files(
        outcomes, read_api_responses(spark, tiny_dir), successes
    )
    assert re.search(join, plan_of(files))


@pytest.mark.parametrize("rows", [skew.MAX_BROADCAST_ROWS, skew.MAX_BROADCAST_ROWS + 1])
def test_lookup_table_is_broadcast_only_within_row_limit(spark, plan_of, rows):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = spark.range(10**9).join(skew.broadcast_if_small(spark.range(rows)), "id")
    assert ("Broadcast" in plan_of(joined)) == (rows <= skew.MAX_BROADCAST_ROWS)


@pytest.mark.parametrize(
    "name", ["win_probability_model", "game_excitement", "fourth_down_advice"]
)
def test_skew_detection_and_deduplication_run_once(spark, tiny_dir, monkeypatch, name):
    for func_name in ("find_crowded", "colocate"):
        monkeypatch.setattr(copies, func_name, Mock(wraps=getattr(copies, func_name)))
    QUERIES[name](spark, tiny_dir)
    assert copies.find_crowded.call_count == copies.colocate.call_count == 1

"""Test that skewed keys are split across tasks without changing the results."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from playlake.frames import create_small_df
from playlake.operators import copies, revisions, skew
from playlake.operators.neighbours import (
    DISTANCE_DECIMAL_PLACES,
    find_nearest_neighbours,
)
from playlake.operators.sequences import OrderedGroups
from playlake.operators.skew import find_crowded, join_with_salting, look_up
from tests.helpers import assert_same_rows, make_df, make_play, to_tuples

ROWS_PER_KEY = {"hot": 400, "warm": 45, "cold": 7, "single": 1}


@pytest.fixture
def groups():
    rng = random.Random(5)
    return {
        key: rng.choices([None, -3, 0, 1, 8], k=size)
        for key, size in ROWS_PER_KEY.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    return create_small_df(
        spark, records, {"key": "string", "place": "int", "value": "int"}
    )


def test_only_keys_above_threshold_are_skewed(rows):
    assert find_crowded(rows, ["key"], 400) is None
    assert dict(to_tuples(find_crowded(rows, ["key"], 40).values)) == {
        "hot": 10,
        "warm": 2,
    }


def test_block_and_salt_bucket_sizes_are_bounded_for_skewed_keys(rows):
    skewed_keys = find_crowded(rows, ["key"], 40)
    block_counts_df = (
        OrderedGroups.of(rows, ["key"], ["place"], skewed_keys)
        .split.groupBy("_block")
        .count()
    )
    salt_counts_df = skewed_keys.scatter(rows).groupBy("key", "_salt").count()
    for counts_df in (block_counts_df, salt_counts_df):
        assert counts_df.agg(F.max("count")).first()[0] <= 80


@pytest.mark.parametrize("limit", [1000, 40, 2])
def test_ordered_groups_match_python_reference(rows, groups, limit):
    amount = F.zeroifnull("value")
    actual_df = (
        OrderedGroups.of(rows, ["key"], ["place"], find_crowded(rows, ["key"], limit))
        .neighbours("value", earlier=-3, later=1)
        .running(so_far=amount)
        .totals(total=amount)
        .rows()
    )
    expected = []
    for key, values in groups.items():
        running_sums = list(accumulate(value or 0 for value in values))
        padded = [None] * 3 + values + [None]
        expected += [
            (key, i, value, padded[i], padded[i + 4], running_sums[i], running_sums[-1])
            for i, value in enumerate(values)
        ]
    assert_same_rows(to_tuples(actual_df), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, rows, how):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("cold", 2), (None, 3)], {"key": "string", "n": "int"}
    )
    actual_df = look_up(rows, lookup_df, ["key"], find_crowded(rows, ["key"], 20), how)
    assert_same_rows(to_tuples(actual_df), to_tuples(rows.join(lookup_df, "key", how)))


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    plays_df = make_df(spark, "plays", [make_play(game_id=i // 2) for i in range(1000)])
    drives = copies.build_play_sequences(
        plays_df, "drive_id", where=F.lit(True), within=["drive_id"], order=[]
    )
    partition_sizes = dict(
        to_tuples(drives.rows().groupBy(F.spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 100


def test_conflict_detection_does_not_join_matching_copies(spark):
    # Joining every pair of copies would produce ten billion rows.
    play_df = make_df(
        spark, "plays", [make_play(pulled_team=team, play_id="p") for team in "AB"]
    )
    duplicates_df = play_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    duplicates_df = duplicates_df.withColumn(
        "record_id", F.expr("record_id * 1000000 + number")
    ).drop("number")
    revised_df = make_df(
        spark, "plays", [make_play(pulled_team="B", play_id="p", yards_gained=None)]
    )
    copies_df = revisions.get_home_away_copies(duplicates_df.union(revised_df))
    assert (
        revisions.find_conflicting_pairs(
            copies_df.withColumn("is_new", F.lit(True))
        ).count()
        == 100_000
    )


def test_salted_join_bounds_partition_size_when_both_sides_are_skewed(spark, crowd):
    crowd(50)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df, right_df = (
        spark.range(303).selectExpr("id div 300 AS key", f"id AS {alias}")
        for alias in "ab"
    )
    joined_df = join_with_salting(left_df, right_df, ["key"])
    partition_sizes = [
        row_count
        for _, row_count in to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 300**2 + 3**2
    assert max(partition_sizes) < 5 * 50**2


@pytest.mark.parametrize(("size", "rows_per_task"), [(4, 1000), (300, 1000), (300, 25)])
def test_nearest_neighbours_match_brute_force_search(spark, crowd, size, rows_per_task):
    crowd(rows_per_task)
    rng = random.Random(size)
    vectors = [[rng.gauss(0, 1) for _ in range(3)] for _ in range(size)]
    vectors[: size // 10] = [[0.5, 0.5, 0.5]] * (size // 10)
    vectors[-1] = [40.0, -40.0, 0.0]
    points = [(f"team {i // 3}", i % 3, *vector) for i, vector in enumerate(vectors)]
    schema = {"team": "string", "season": "int", **dict.fromkeys("xyz", "double")}

    expected = []
    for team, season, *vector in points:
        candidates = [
            (*other[:2], math.dist(vector, other[2:]))
            for other in points
            if other[0] != team
        ]
        candidates.sort(
            key=lambda candidate: (
                round(candidate[2], DISTANCE_DECIMAL_PLACES),
                candidate,
            )
        )
        expected += [
            (team, season, rank, *neighbour)
            for rank, neighbour in enumerate(candidates[:5], 1)
        ]
    actual_df = find_nearest_neighbours(
        create_small_df(spark, points, schema), "xyz", "team", "season", 5
    )
    assert_same_rows(to_tuples(actual_df), expected)

"""Test column expressions for exact rounding, strict JSON and timestamp parsing, and object keys."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from playlake.frames import create_small_df
from playlake.functions import json_text, object_keys
from playlake.functions.rounding import rounded_mean, rounded_ratio
from tests.helpers import to_tuples, utc


def apply_to_texts(spark, column_fn, texts, column="text"):
    df = create_small_df(spark, [(text,) for text in texts], {column: "string"})
    return dict(to_tuples(df.select(column, column_fn(F.col(column)).alias("result"))))


def round_half_up(value, scale):
    return float(value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP))


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in (1, 3, 7, 16, 80, 2000)
    ]
    pairs += [(1003, 2000), (-1003, 2000), (2**62, 2**40 + 1)]
    df = create_small_df(
        spark, [*pairs, (1, 0), (None, 1)], {"top": "bigint", "bottom": "bigint"}
    )
    expected = [
        round_half_up(Decimal(numerator) / denominator, 3)
        for numerator, denominator in pairs
    ] + [None, None]
    assert [
        row[0] for row in df.select(rounded_ratio("top", "bottom", 3)).collect()
    ] == expected


def test_means_round_ties_consistently_across_partition_counts(spark):
    rng = random.Random(3)
    groups = [
        [Decimal(rng.randint(-9000, 9000)) / 1000 for _ in range(6)] for _ in range(300)
    ]
    rows = [
        (group, float(value)) for group, values in enumerate(groups) for value in values
    ]
    df = create_small_df(
        spark, [*rows, (0, None), (-1, None)], {"group": "int", "value": "double"}
    )
    expected = {
        group: round_half_up(sum(values) / 6, 3) for group, values in enumerate(groups)
    }
    for num_partitions in (1, 7):
        means_df = (
            df.repartition(num_partitions)
            .groupBy("group")
            .agg(rounded_mean("value", 3))
        )
        assert dict(to_tuples(means_df)) == {**expected, -1: None}


def test_means_stay_exact_beyond_double_precision(spark):
    values = [4e12, 0.0015, -4e12] * 3
    df = create_small_df(
        spark, [(value,) for value in values], {"value": "double"}
    ).coalesce(1)
    assert df.agg(rounded_mean("value", 3)).first()[0] == 0.001
    assert df.agg(rounded_mean("abs(value) * 1e280", 3)).first()[0] == pytest.approx(
        8e292 / 3
    )


def test_parses_iso_8601_timestamps_and_defaults_to_utc(spark):
    expected = {
        "2024-09-01T12:00:00.000Z": utc(2024, 9, 1, 12),
        "2024-09-01T12:00:00.123456Z": utc(2024, 9, 1, 12, 0, 0, 123456),
        "2024-09-01T12:00:00-05:30": utc(2024, 9, 1, 17, 30),
        "2024-09-01T12:00:00+0200": utc(2024, 9, 1, 10),
        "2024-09-01T12:00+02": utc(2024, 9, 1, 10),
        "2024-09-01T12:00:00": utc(2024, 9, 1, 12),
        "2024-09-01 12:00": utc(2024, 9, 1, 12),
        "2024-09-01": utc(2024, 9, 1),
        "20240901": utc(2024, 9, 1),
        "20240901T120000Z": utc(2024, 9, 1, 12),
        "20240901T1230-0100": utc(2024, 9, 1, 13, 30),
        "2024-09-01T12": utc(2024, 9, 1, 12),
        "2024-09-01T12:00:00,5Z": utc(2024, 9, 1, 12, 0, 0, 500000),
        **dict.fromkeys(
            ["", "TBD", "now", "12:30", "2024", "2024-02-30T12:00:00Z", None]
        ),
    }
    assert apply_to_texts(spark, json_text.iso_timestamp, expected) == expected


def test_parses_iso_ordinal_and_week_dates(spark):
    noon_timestamps = [
        "2024-245T12:00:00Z",
        "2024245T1200",
        "2024-W35-7T14:00+02:00",
        "2024W357T12",
    ]
    invalid_dates = [
        "2023-366",
        "2024-000",
        "2024-W00-1",
        "2024-W53-1",
        "2024-W35-8",
        "2024-W357",
    ]
    expected = {
        **dict.fromkeys(noon_timestamps, utc(2024, 9, 1, 12)),
        "2024-366": utc(2024, 12, 31),
        "2025-W01-1": utc(2024, 12, 30),
        "2020-W53-7": utc(2021, 1, 3),
        "2026-W01-4": utc(2026, 1, 1),
        **dict.fromkeys(invalid_dates),
    }
    assert apply_to_texts(spark, json_text.iso_timestamp, expected) == expected


def test_json_array_size_is_null_unless_input_is_valid_array(spark):
    # The malformed JSON is synthetic test data.
    invalid_inputs = [
        "",
        "[1",
        "[1] x",
        "[1][2]",
        '{"a": 1}',
        "['a']",
        "[NaN]",
        "[1,]",
        "null",
        None,
    ]
    invalid_inputs += ['[1],"x":1', '[1],"body":[2]', '[1],"closed":true}', "[1]}"]
    expected = {
        "[]": 0,
        ' [1, {"a": [2, 3]}]\n': 2,
        '["]"]': 1,
        **dict.fromkeys(invalid_inputs),
    }
    assert apply_to_texts(spark, json_text.json_array_size, expected) == expected


def test_is_play_file_matches_only_json_files_in_week_partitions(spark):
    expected = {
        "raw/year=2024/week=3/Old_Mill_A&M_plays.json": True,
        "raw/year=2024/week=03/other.json": True,
        "raw/year=2024/week=3/A_plays.json.tmp": False,
        "raw/year=2024/week=3/A_plays.json\n": False,
        "raw/year=2024/week=3/old/A_plays.json": False,
        "raw/year=2024/week=x/A_plays.json": False,
        "raw/backup/year=2024/week=3/A_plays.json": False,
    }
    assert (
        apply_to_texts(
            spark, lambda _: object_keys.is_play_file(), expected, "object_key"
        )
        == expected
    )


def test_object_key_replaces_only_spaces_in_team_name():
    assert (
        object_keys.key_for(2024, 3, "St. Ó A&M")
        == "raw/year=2024/week=3/St._Ó_A&M_plays.json"
    )

"""Test sketches, sampling and bootstrap confidence intervals against exact results."""

import math
import random
from itertools import product

import numpy as np
import pytest

from playlake.jobs import extracts
from playlake.operators import sampling, sketches
from playlake.plans import estimates
from playlake.sources.tables import read_plays
from tests.helpers import query_rows, assert_same_table, make_df, make_play, to_tuples


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    yards_sql = """SELECT offense, season, list(yards_gained) FROM plays
        WHERE COLUMNS(['down', 'distance', 'offense', 'yards_gained']) IS NOT NULL GROUP BY ALL"""
    yards_by_team_season = {
        (team, season): np.array(yards)
        for team, season, yards in query_rows(data_dir, yards_sql)
    }
    for team, season, play_count, *quantiles in to_tuples(
        estimates.approx_yards_quantiles(spark, data_dir)
    ):
        yards = yards_by_team_season.pop((team, season))
        assert play_count == len(yards) and quantiles == sorted(quantiles)
        for value, probability in zip(
            quantiles, sketches.YARDS_QUANTILES.values(), strict=True
        ):
            assert value in yards
            assert (
                np.mean(yards < value) - 0.005
                <= probability
                <= np.mean(yards <= value) + 0.005
            )
    assert not yards_by_team_season


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    counts_sql = """
        SELECT season, week, count(*), count(DISTINCT (game_id, play_id)), count(DISTINCT game_id)
        FROM plays WHERE game_id IS NOT NULL AND play_id IS NOT NULL GROUP BY ROLLUP (1, 2)"""
    exact_counts = {row[:2]: row[2:] for row in query_rows(data_dir, counts_sql)}
    for row in estimates.approx_distinct_plays(spark, data_dir).collect():
        row_count, *distinct_counts = exact_counts.pop((row.season, row.week))
        assert row.level == ("week" if row.week else "season" if row.season else "all")
        assert row.row_count == row_count
        assert [row.distinct_plays, row.distinct_games] == pytest.approx(
            distinct_counts, rel=0.05
        )
    assert not exact_counts


def test_new_week_merges_with_stored_sketches(spark, lake):
    for rows in (
        [make_play(play_id="both"), make_play()],
        [make_play(play_id="both", week=2)],
    ):
        sketches_df = extracts.write_weekly_sketches(
            make_df(spark, "plays", rows), lake
        )
    overall_df = sketches.estimate_distinct_counts(sketches_df).where("level = 'all'")
    assert to_tuples(overall_df) == [("all", None, None, 3, 2, 1)]


def test_frequent_situations_match_exact_counts(spark, data_dir):
    expected_sql = """SELECT offense, down, distance, count(*) AS n, sum(n) OVER ()::BIGINT AS total
        FROM plays WHERE COLUMNS(['down', 'distance', 'offense']) IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY n > 0.002 * total"""
    actual = to_tuples(estimates.approx_frequent_situations(spark, data_dir))
    assert actual and sorted(actual) == sorted(query_rows(data_dir, expected_sql))


def test_sample_contains_all_rows_for_ten_percent_of_games_per_season(
    spark, lake, odd_dir
):
    plays_df = read_plays(spark, odd_dir)
    sampled_games_df = extracts.write_game_sample(plays_df, lake)
    games_per_season = query_rows(
        odd_dir, "SELECT season, count(DISTINCT game_id) FROM plays GROUP BY ALL"
    )
    expected = {
        (season, game_count, math.ceil(game_count / 10))
        for season, game_count in games_per_season
    }
    assert (
        set(to_tuples(sampled_games_df.groupBy("season", "season_games").count()))
        == expected
    )

    sampled_plays_df = spark.read.parquet(lake.path("sample/plays")).select(
        *plays_df.columns
    )
    expected_plays_df = plays_df.join(sampled_games_df, ["season", "game_id"]).select(
        *plays_df.columns
    )
    assert_same_table(sampled_plays_df, expected_plays_df)
    counts_df = sampled_plays_df.groupBy("season", "game_id").count()
    assert set(to_tuples(counts_df)) == set(
        to_tuples(sampled_games_df.drop("season_games"))
    )


def test_sample_is_unbiased_and_independent_of_order_duplicates_and_skew(spark, crowd):
    rows = [make_play(game_id=game_id) for game_id in range(5000)]

    def sample_game_ids(plays):
        return {
            row.game_id
            for row in sampling.sample_games(make_df(spark, "plays", plays)).collect()
        }

    baseline_ids = sample_game_ids(rows)
    assert (
        len(baseline_ids) == 500
        and 200 <= sum(game_id < 2500 for game_id in baseline_ids) <= 300
    )
    crowd(700)
    assert sample_game_ids(rows[::-1] + rows[:50] * 20) == baseline_ids


def compute_intervals_by_team(spark, gains_by_team, **options):
    rows = [
        make_play(offense=team, game_id=game_id, yards_gained=gain)
        for team, gains in gains_by_team.items()
        for game_id, gain in enumerate([*gains, None])
    ]
    intervals_df = sampling.compute_bootstrap_intervals(
        make_df(spark, "plays", rows), **options
    )
    return {row.team: row for row in intervals_df.collect()}


def test_bootstrap_intervals_match_exhaustive_resampling(spark):
    rng = random.Random(2)
    gains_by_team = {
        f"Team {n}": rng.choices(range(-3, 30), k=1 + n % 6) for n in range(30)
    }
    intervals = compute_intervals_by_team(spark, gains_by_team)
    assert (
        compute_intervals_by_team(spark, dict(reversed(gains_by_team.items())))
        == intervals
    )
    for team, gains in gains_by_team.items():
        means = np.mean(list(product(gains, repeat=len(gains))), axis=1)
        bounds = np.quantile(means, [0.005, 0.05, 0.95, 0.995], method="inverted_cdf")
        assert (intervals[team].games, intervals[team].avg_ypp) == (
            len(gains),
            np.mean(gains),
        )
        assert bounds[0] <= intervals[team].ypp_low <= bounds[1]
        assert bounds[2] <= intervals[team].ypp_high <= bounds[3]


def test_large_season_is_resampled_in_blocks(spark, crowd):
    crowd(500)
    gains = random.Random(4).choices(range(12), k=1500)
    row = compute_intervals_by_team(spark, {"Guests": gains}, games_per_block=100)[
        "Guests"
    ]
    standard_error = np.std(gains) / math.sqrt(len(gains))
    assert row.avg_ypp == pytest.approx(np.mean(gains))
    z_scores = [
        (row.avg_ypp - row.ypp_low) / standard_error,
        (row.ypp_high - row.avg_ypp) / standard_error,
    ]
    assert z_scores == pytest.approx([1.96, 1.96], abs=0.2)


def test_resampling_is_uniform_across_blocks(spark):
    # Games within a block are identical, so resampling each block separately would give zero variance.
    row = compute_intervals_by_team(
        spark, {"A": [0] * 40 + [10] * 60}, games_per_block=20
    )["A"]
    assert (row.ypp_low, row.avg_ypp, row.ypp_high) == pytest.approx(
        (5.0, 6, 6.9), abs=0.11
    )

"""Tests for play tagging, team-game aggregation and the reports built on it."""

import logging

from playlake.functions.football import SPECIAL_TEAMS_TYPES
from playlake.jobs.aggregate import run_reports, write_stats
from playlake.operators import previews, reports
from playlake.operators.game_stats import tag_scrimmage_plays, compute_team_game_stats
from tests.helpers import (
    read_data_files,
    make_df,
    make_play,
    records,
    make_tracked_teams,
    to_tuples,
)


def compute_game_stats(spark, plays, **options):
    return compute_team_game_stats(make_df(spark, "plays", plays), **options)


def test_success_threshold_depends_on_down_and_distance(spark):
    expected = {
        (1, 10, 5): True,
        (1, 9, 4): False,
        (2, 10, 7): True,
        (2, 10, 6): False,
        (2, 90, 63): True,
        (3, 4, 4): True,
        (4, 4, 3): False,
        (1, 0, 0): True,
        (1, -4, -2): True,
        (0, 1, 50): False,
        (5, 1, 50): False,
        (1, 10, None): False,
    }
    plays = [
        make_play(down=down, distance=distance, yards_gained=gain)
        for down, distance, gain in expected
    ]
    plays += [make_play(down=None), make_play(distance=None)]
    tagged = tag_scrimmage_plays(make_df(spark, "plays", plays)).collect()
    assert {
        (r.down, r.distance, r.yards_gained): r.is_success for r in tagged
    } == expected


def test_plays_with_null_yards_count_in_denominators(spark):
    plays = [
        make_play(down=3, yards_gained=20, scoring=True, ppa=1.0),
        make_play(down=3, yards_gained=None, ppa=0.0001),
        make_play(yards_gained=-3),
    ]
    (row,) = compute_game_stats(spark, plays).collect()
    assert row[6:] == (3, 17, 5.667, 0.333, 2, 1, 0.5, 1, 0.333, 1, 0.5001)


def test_counts_are_null_when_all_inputs_are_null(spark):
    (row,) = compute_game_stats(
        spark, [make_play(down=3, yards_gained=None, scoring=None, home=None)]
    ).collect()
    assert row[5:] == (None, 1, None, None, 0.0, 1, None, None, None, None, None, None)


def test_duplicate_pull_doubles_counts_unless_deduplicated(spark):
    unique_plays = [make_play(yards_gained=25), make_play(down=3, yards_gained=2)]
    duplicated_df = make_df(spark, "plays", unique_plays + unique_plays)
    (doubled,) = compute_team_game_stats(duplicated_df).collect()
    assert (doubled.plays, doubled.big_plays, doubled.yards_per_play) == (4, 2, 13.5)
    for plays in (duplicated_df, duplicated_df.drop("record_id")):
        assert to_tuples(compute_team_game_stats(plays, deduplicate=True)) == to_tuples(
            compute_game_stats(spark, unique_plays)
        )


def test_deduplicates_before_filtering_plays(spark):
    versions = [make_play(play_id="p"), make_play(play_id="p", down=None)]
    assert compute_game_stats(spark, versions, deduplicate=True).isEmpty()


def test_options_apply_independently(spark):
    plays = [
        make_play(play_type="Punt"),
        make_play(play_type=None, yards_gained=12),
        make_play(offense="B"),
    ]

    def get_team_counts(**options):
        stats = compute_game_stats(spark, plays, **options)
        return sorted(to_tuples(stats.select("team", "plays", "big_plays")))

    assert get_team_counts() == [("A", 2, 0), ("B", 1, 0)]
    assert get_team_counts(exclude_types=SPECIAL_TEAMS_TYPES) == [
        ("A", 1, 0),
        ("B", 1, 0),
    ]
    assert get_team_counts(teams=make_df(spark, "teams", make_tracked_teams("A"))) == [
        ("A", 2, 0)
    ]
    assert get_team_counts(big_play_yards=12) == [("A", 2, 1), ("B", 1, 0)]


def test_reports_weight_games_equally(spark):
    plays = [make_play(game_id=1, down=3, yards_gained=10)]
    plays += [make_play(game_id=2, down=3, yards_gained=0) for _ in range(3)]
    plays += [make_play(game_id=3, yards_gained=0)]
    stats = compute_game_stats(spark, plays)
    assert to_tuples(reports.third_down_by_team(stats)) == [("A", 0.5, 1, 4, 2)]
    assert reports.team_season_offense(stats).first().avg_ypp == 3.33


def test_write_stats_overwrites_table_sorted_and_reports_row_count(spark, lake, caplog):
    caplog.set_level(logging.INFO, "playlake")
    write_stats(compute_game_stats(spark, [make_play(season=1999)]), lake)
    plays = [
        make_play(week=10),
        make_play(week=2, offense="B"),
        make_play(week=2),
        make_play(week=2),
    ]
    assert write_stats(compute_game_stats(spark, plays), lake) == 3
    assert "4 scrimmage plays into 3 team-games" in caplog.text
    assert to_tuples(lake.read_stats(spark).select("week", "team")) == [
        (2, "A"),
        (2, "B"),
        (10, "A"),
    ]
    assert all(
        "/" not in name and ".snappy." in name for name in read_data_files(lake.stats)
    )


def test_report_filters_apply_before_limit_and_to_sql_view(spark, lake):
    higher_ranked_plays = [
        make_play(game_id=game_id, offense="B", yards_gained=9) for game_id in range(12)
    ]
    write_stats(
        compute_game_stats(
            spark, [*higher_ranked_plays, make_play(), make_play(season=2023)]
        ),
        lake,
    )
    top_games = run_reports(spark, lake, team="A", season=2024)[3]
    assert to_tuples(top_games.select("team", "season")) == [("A", 2024)]
    assert to_tuples(spark.sql("SELECT team, season FROM stats")) == [("A", 2024)]


def test_previews_count_all_matching_rows(spark):
    plays = make_df(spark, "plays", [make_play(week=i % 2) for i in range(25)])
    for week, total in ((None, 25), (0, 13), (1, 12)):
        preview_rows = records(previews.preview_plays(plays, week=week))
        assert [row["total_rows"] for row in preview_rows] == [total] * 10
    assert previews.preview_plays(plays, season=1999).isEmpty()

"""Tests for player box scores parsed from play descriptions. All players and plays are fictional."""

import pytest

from playlake.operators import players
from playlake.sources.tables import read_plays
from tests.helpers import (
    query_rows,
    assert_same_rows,
    make_df,
    make_play,
    records,
    to_tuples,
)

PASSER = "Ul D'Arn"
RECEIVER = "Pé Rosk, Jr."
RUSHER = "Iv van Tol"
KICKER = "Ko MacLey"
DEFENDER = "Ya Kelv II"

# (play_text, play_type, yards_gained, scoring) for each play.
GAME_PLAYS = [
    (f"{KICKER} kicks off, {DEFENDER} brings it back 30 yards", "Kickoff", 0, False),
    (
        f"{RUSHER} carries for -2 yards (Note: by (us)), stopped by {DEFENDER}",
        "Rush",
        None,
        False,
    ),
    (f"{RUSHER} moves the ball 5 yards (Note: stopped by Nobody)", "RUSH", 5, True),
    (f"{RUSHER} loses the ball, taken by {DEFENDER}", "Fumble", 0, False),
    (f"{PASSER} throws to {RECEIVER} for 20 yards, touchdown", None, 20, None),
    (f"{PASSER} throws toward {RECEIVER}, incomplete", "Pass", 0, False),
    (
        f"{PASSER} throws toward {RECEIVER}, picked off by {DEFENDER}",
        "Interception",
        0,
        False,
    ),
    (
        f"{PASSER} is brought down behind the line by {DEFENDER}, -6 yards",
        "Sack",
        -6,
        False,
    ),
    (f"{KICKER} punts 44 yards, fielded by {DEFENDER}", "Punt", 0, False),
    (f"{KICKER} kicks from 38 yards, good", "Field Goal", 0, True),
    (f"{KICKER} kicks from 55 yards, wide", "Field Goal", 0, False),
    (f"{KICKER} adds the extra point", "Extra Point", 0, True),
    (f"{KICKER} misses the extra point", "Extra Point", 0, False),
    ("Flag on the play, ball moved -5 yards", "Penalty", -5, False),
    ("", "Rush", 3, False),
    (None, "Rush", 3, False),
]


@pytest.fixture
def pulled_twice(spark):
    rows = [
        make_play(
            play_text=text, play_type=play_type, yards_gained=yards, scoring=scoring
        )
        for text, play_type, yards, scoring in GAME_PLAYS
    ]
    return make_df(spark, "plays", rows * 2)


def test_box_scores_include_every_named_player(pulled_twice):
    box_scores = records(
        players.compute_box_scores(pulled_twice).drop("game_id", "season", "week")
    )
    actual = {
        (row.pop("team"), row.pop("player")): {
            stat: value for stat, value in row.items() if value
        }
        for row in box_scores
    }
    assert actual == {
        ("A", PASSER): {
            "pass_attempts": 3,
            "completions": 1,
            "passing_yards": 20,
            "passing_touchdowns": 1,
            "interceptions_thrown": 1,
            "sacks_taken": 1,
            "sack_yards": -6,
        },
        ("A", RECEIVER): {
            "targets": 3,
            "receptions": 1,
            "receiving_yards": 20,
            "receiving_touchdowns": 1,
        },
        ("A", RUSHER): {
            "carries": 2,
            "rushing_yards": 3,
            "rushing_touchdowns": 1,
            "fumbles_lost": 1,
        },
        ("A", KICKER): {
            "field_goal_attempts": 2,
            "field_goals_made": 1,
            "longest_field_goal": 38,
            "extra_point_attempts": 2,
            "extra_points_made": 1,
            "punts": 1,
            "punt_yards": 44,
            "kickoffs": 1,
        },
        ("B", DEFENDER): {
            "kick_returns": 1,
            "kick_return_yards": 30,
            "punts_fielded": 1,
            "tackles": 2,
            "sacks": 1,
            "interceptions": 1,
            "fumbles_recovered": 1,
        },
    }


def test_passing_efficiency(pulled_twice):
    expected_rating = (100 + 8.4 * 20 + 330 - 200) / 3
    actual = to_tuples(players.compute_passer_ratings(pulled_twice))
    assert_same_rows(actual, [(2024, "A", PASSER, 1, 3, 1, 20, 1, 1, expected_rating)])


def test_box_score_totals_reconcile_with_play_counts(spark, small_dir):
    phrases = {
        "receptions": "throws to ",
        "targets": "throws to",
        "sacks": "is brought down",
        "sacks_taken": "is brought down",
        "interceptions": "picked off by",
        "punts": " punts ",
        "field_goal_attempts": "kicks from",
    }
    count_exprs = ", ".join(
        f"count(*) FILTER (play_text LIKE '%{text}%')" for text in phrases.values()
    )
    box_scores = players.compute_box_scores(read_plays(spark, small_dir))
    expected = query_rows(small_dir, f"SELECT {count_exprs} FROM latest_plays")
    assert to_tuples(box_scores.groupBy().sum(*phrases)) == expected

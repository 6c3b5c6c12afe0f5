"""Test game and drive analytics against hand-computed results and pure-Python references."""

from collections import defaultdict
from statistics import fmean

import pytest

from playlake.operators import drives, games, quality, revisions, standings
from playlake.sources.tables import read_plays
from tests.helpers import (
    query_rows,
    assert_same_rows,
    make_df,
    make_game,
    make_play,
    make_tracked_teams,
    to_tuples,
    utc,
)


def lines_of(spark, score_timeline):
    """Return a game's line scores from pre-play (period, offense_score, defense_score) tuples."""
    rows = [
        make_play(
            play_number=i,
            period=period,
            offense_score=offense_score,
            defense_score=defense_score,
        )
        for i, (period, offense_score, defense_score) in enumerate(score_timeline)
    ]
    return to_tuples(
        games.line_scores(make_df(spark, "plays", rows)).drop(
            "game_id", "season", "week"
        )
    )


def test_line_scores_ignore_score_decreases(spark):
    first_half = [(1, 7, 0), (2, 7, 0), (2, 7, 3)]
    remaining_plays = [
        (3, 0, 0),
        (4, 7, 3),
        (4, 10, 10),
        (5, 10, 10),
        (5, 10, 16),
        (None, 3, 3),
    ]
    assert lines_of(spark, first_half + remaining_plays) == [
        ("A", "B", True, 7, 0, 0, 3, 0, 10),
        ("B", "A", False, 0, 3, 0, 7, 6, 16),
    ]


def test_points_on_last_play_of_quarter_count_toward_that_quarter(spark):
    assert lines_of(
        spark, [(1, 0, 0), (2, 3, 0), (2, 10, 0), (4, 10, 7), (5, 10, 10)]
    ) == [
        ("A", "B", True, 3, 7, 0, 0, 0, 10),
        ("B", "A", False, 0, 0, 7, 3, 0, 10),
    ]


def test_tie_does_not_count_as_lead_change(spark):
    leads = [0, -7, -14, 0, -3, 0, 4, 1]
    rows = [
        make_play(play_number=i, offense_score=20 + lead, defense_score=20)
        for i, lead in enumerate(leads)
    ]
    assert to_tuples(games.lead_changes(make_df(spark, "plays", rows))) == [
        (1, 1, 4, 14, 1, 14)
    ]


def test_tie_ends_win_streak_and_equal_records_share_rank(spark):
    schedule = [
        ("Guests", 7),
        ("Guests", 7),
        ("Guests", 0),
        ("B", 7),
        ("C", 7),
        ("Guests", 7),
    ]
    rows = [
        make_game("A", away, points, 0, week=week)
        for week, (away, points) in enumerate(schedule)
    ]
    game_results_df = games.game_results(make_df(spark, "plays", rows))
    standings_df = standings.conference_standings(
        game_results_df, make_df(spark, "teams", make_tracked_teams(*"ABC"))
    )
    actual = to_tuples(
        standings_df.select(
            "team", "wins", "conference_wins", "longest_win_streak", "place"
        )
    )
    assert sorted(actual) == [("A", 5, 2, 3, 1), ("B", 0, 0, 0, 2), ("C", 0, 0, 0, 2)]


def test_points_off_turnovers_count_only_next_drive(spark):
    def make_team_b_play(**overrides):
        return make_play(offense="B", defense="A", **overrides)

    rows = [
        make_play(drive_number=1, play_type="Fumble"),
        make_team_b_play(drive_number=2, play_type="Field Goal", scoring=True),
        make_play(drive_number=3, play_type="Interception"),
        make_team_b_play(drive_number=4, play_type="Punt"),
        make_team_b_play(drive_number=6, scoring=True),
    ]
    actual = to_tuples(drives.points_off_turnovers(make_df(spark, "plays", rows)))
    assert actual == [("B", 2024, 2, 0, 1, 3, 1.5)]


@pytest.mark.parametrize(("period", "points"), [(1, 7), (2, 0), (3, 7), (4, 0)])
def test_points_off_turnovers_do_not_carry_past_halftime_or_regulation(
    spark, period, points
):
    rows = [
        make_play(period=period, play_type="Interception"),
        make_play(
            period=period + 1, drive_number=2, offense="B", defense="A", scoring=True
        ),
    ]
    result_df = drives.points_off_turnovers(make_df(spark, "plays", rows))
    assert to_tuples(result_df.select("team", "takeaways", "points")) == [
        ("B", 1, points)
    ]


def test_finds_sequence_gaps_of_any_size(spark):
    rows = [
        make_play(play_number=number)
        for number in (None, 0, 3, 3, 63, 64, 66, 2**31 - 1)
    ]
    gaps_df = quality.find_sequence_gaps(make_df(spark, "plays", rows)).drop(
        "game_id", "drive_number"
    )
    assert sorted(to_tuples(gaps_df)) == [(1, 2), (4, 62), (65, 65), (67, 2**31 - 2)]


def test_value_moving_to_adjacent_column_creates_revision(spark):
    snapshots = [(3, None), (3, None), (None, 3), (3, None)]
    rows = [
        make_play(
            play_id="p", down=down, distance=distance, landed_at=utc(2024, 9, day)
        )
        for day, (down, distance) in enumerate(snapshots, start=1)
    ]
    history_df = revisions.build_revision_history(make_df(spark, "plays", rows * 2))
    assert to_tuples(history_df.select("version_no", "valid_to", "copies")) == [
        (1, utc(2024, 9, 3), 2),
        (2, utc(2024, 9, 4), 1),
        (3, None, 1),
    ]


@pytest.mark.parametrize("rows_per_task", [10_000, 60, 8])
def test_scoring_probabilities_match_value_iteration(
    spark, odd_dir, crowd, rows_per_task
):
    crowd(rows_per_task)
    transitions_sql = """
        SELECT [down, (distance > 3)::INT + (distance > 6)::INT + (distance > 10)::INT,
                yards_to_goal // 10] AS state,
            lead(state) OVER (PARTITION BY game_id, drive_id ORDER BY play_number, play_id), scoring
        FROM latest_plays
        WHERE drive_id IS NOT NULL AND play_number IS NOT NULL AND down BETWEEN 1 AND 4
            AND distance >= 1 AND yards_to_goal BETWEEN 1 AND 99"""
    transitions = defaultdict(list)
    for state, next_state, scored in query_rows(odd_dir, transitions_sql):
        transitions[tuple(state)].append(
            tuple(next_state) if next_state else bool(scored)
        )
    probabilities = {True: 1.0, False: 0.0} | dict.fromkeys(transitions, 0.0)
    for _ in range(500):
        probabilities |= {
            state: fmean(map(probabilities.get, next_states))
            for state, next_states in transitions.items()
        }

    distance_buckets = ("short", "medium", "long", "very_long")
    expected = [
        (
            down,
            distance_buckets[bucket],
            zone,
            len(next_states),
            probabilities[down, bucket, zone],
        )
        for (down, bucket, zone), next_states in transitions.items()
    ]
    assert_same_rows(
        to_tuples(drives.compute_scoring_probabilities(read_plays(spark, odd_dir))),
        expected,
    )

"""Test iterative ratings against dense linear algebra solutions and graphs with known results."""

import math
from itertools import pairwise, product
from statistics import multimode

import numpy as np
import pytest

from playlake.operators.games import game_results
from playlake.plans import ratings
from playlake.ratings import adjusted, elo, titles, win_graph
from tests.helpers import (
    query_rows,
    assert_same_rows,
    make_df,
    make_game,
    make_play,
    make_tracked_teams,
    to_tuples,
    write_tables,
)


def results(spark, games):
    return game_results(make_df(spark, "plays", games))


def dense_adjusted_yards(data_dir):
    rows = query_rows(
        data_dir,
        """SELECT season, offense, defense, yards_gained FROM latest_plays
        WHERE COLUMNS(['down', 'distance', 'offense', 'defense', 'yards_gained']) IS NOT NULL""",
    )
    for season in {row[0] for row in rows}:
        _, offenses, defenses, yards = zip(
            *(row for row in rows if row[0] == season), strict=True
        )
        teams = sorted({*offenses, *defenses})
        design = (
            np.hstack([np.equal.outer(side, teams) for side in (offenses, defenses)])
            * 1.0
        )
        normal_matrix = design.T @ design + adjusted.RIDGE_PENALTY * np.eye(
            2 * len(teams)
        )
        adjusted_yards = np.mean(yards) + np.linalg.solve(
            normal_matrix, design.T @ (yards - np.mean(yards))
        )
        for team, offense_yards, defense_yards in zip(
            teams, *adjusted_yards.reshape(2, -1), strict=True
        ):
            yield season, team, offenses.count(team), defenses.count(
                team
            ), offense_yards, defense_yards


def dense_schedule_ratings(data_dir):
    rows = query_rows(
        data_dir,
        "SELECT season, team, opponent, scored::BIGINT - allowed FROM game_sides",
    )
    for season in {row[0] for row in rows}:
        _, team_names, opponent_names, margins = zip(
            *(row for row in rows if row[0] == season), strict=True
        )
        teams = sorted(set(team_names))
        team_matrix, opponent_matrix = (
            np.equal.outer(teams, names) * 1 for names in (team_names, opponent_names)
        )
        games = team_matrix.sum(axis=1)
        matchups = team_matrix @ opponent_matrix.T
        wins = team_matrix @ (np.array(margins) > 0)
        losses = team_matrix @ (np.array(margins) < 0)
        rating = np.linalg.solve(np.diag(2 + games) - matchups, 1 + (wins - losses) / 2)
        columns = (games, wins, losses, rating, matchups @ rating / games)
        for row in zip(teams, *(column.tolist() for column in columns), strict=True):
            yield season, *row


def test_adjusted_yards_match_ridge_solution(spark, small_dir):
    actual = to_tuples(ratings.opponent_adjusted_yards(spark, small_dir))
    assert_same_rows(actual, list(dense_adjusted_yards(small_dir)))


def test_adjusted_yards_handle_edge_case_rows(spark, tmp_path):
    edge_cases = [
        make_play(yards_gained=None),
        make_play(defense=None),
        make_play(defense="A"),
        make_play(season=2021),
    ]
    data_dir = write_tables(
        tmp_path,
        plays=[
            make_play(yards_gained=2**31 - 1),
            make_play(),
            *edge_cases,
            *edge_cases,
        ],
    )
    actual = to_tuples(ratings.opponent_adjusted_yards(spark, data_dir))
    assert_same_rows(actual, list(dense_adjusted_yards(data_dir)))


def test_schedule_ratings_match_colley_solution(spark, odd_dir):
    actual = to_tuples(ratings.schedule_adjusted_ratings(spark, odd_dir))
    assert_same_rows(actual, list(dense_schedule_ratings(odd_dir)))


def test_schedule_ratings_handle_skewed_team(spark, crowd, tmp_path):
    crowd(4)
    games = [make_game("Guests", f"Team {i}", 7, i) for i in range(12)]
    data_dir = write_tables(tmp_path, plays=games)
    actual = to_tuples(ratings.schedule_adjusted_ratings(spark, data_dir))
    assert_same_rows(actual, list(dense_schedule_ratings(data_dir)))


def test_elo_updates_use_start_of_week_ratings(spark):
    games = [
        make_game("A", "B", 7, 0),
        make_game("A", "C", 3, 3),
        make_game("B", "A", 1, 0, season=2025),
    ]
    elo_df = elo.compute_weekly_elo(results(spark, games)).where("team = 'A'")
    rating_drop = 20 / (1 + 10 ** ((1490 - 1505) / 400))
    expected = [
        ("A", 2024, 1, 2, 1500.0, 1505.0),
        ("A", 2025, 1, 1, 1505.0, 1505 - rating_drop),
    ]
    assert_same_rows(to_tuples(elo_df), expected)


def test_elo_carries_rating_forward_over_inactive_weeks(spark):
    ties = [make_game("C", "D", 0, 0, week=week) for week in range(2, 12)]
    games = [make_game("A", "B", 7, 0), *ties, make_game("A", "C", 0, 7, week=12)]
    elo_df = elo.compute_weekly_elo(results(spark, games)).where("team IN ('A', 'B')")
    rating_drop = 20 / (1 + 10 ** (-10 / 400))
    first_week = [("A", 2024, 1, 1, 1500.0, 1510.0), ("B", 2024, 1, 1, 1500.0, 1490.0)]
    assert_same_rows(
        to_tuples(elo_df), [*first_week, ("A", 2024, 12, 1, 1510.0, 1510 - rating_drop)]
    )


@pytest.mark.parametrize("steps", [0, 7])
def test_pagerank_matches_power_iteration_when_one_team_loses_to_all(
    spark, crowd, steps
):
    crowd(4)
    teams = "ABCDEFG"
    wins = [*pairwise("ABCA"), "AB", "GD", *((team, "G") for team in "ABCDEF")]
    adjacency = np.zeros((len(teams), len(teams)))
    for winner, loser in wins:
        adjacency[teams.index(winner), teams.index(loser)] += 1
    adjacency[:, ~adjacency.any(axis=0)] = 1
    scores = np.full(len(teams), 1 / len(teams))
    for _ in range(steps):
        scores = 0.15 / len(teams) + 0.85 * adjacency / adjacency.sum(axis=0) @ scores
    pagerank_df = win_graph.compute_pagerank(
        results(spark, [make_game(*win, 1, 0) for win in wins]), steps=steps
    )
    assert_same_rows(
        to_tuples(pagerank_df.drop("season")),
        list(zip(teams, scores.tolist(), strict=True)),
    )


def test_win_distances_have_no_path_length_limit(spark):
    teams = [f"Team {i:02d}" for i in range(18)]
    games = [make_game(winner, loser, 1, 0) for winner, loser in pairwise(teams)]
    distances_df = win_graph.compute_win_distances(
        results(spark, [*games, make_game("Tied", teams[0], 0, 0)])
    )
    hops = dict(to_tuples(distances_df.select("team", "hops")))
    assert hops == {"Tied": None} | {team: i for i, team in enumerate(teams)}


def test_one_way_edges_do_not_merge_strongly_connected_components(spark):
    wins = [
        *pairwise("ABCDEFGHA"),
        *pairwise("XYZX"),
        *pairwise("MNM"),
        "AX",
        "ZM",
        "NQ",
    ]
    components_df = win_graph.parity_circles(
        results(spark, [make_game(*win, 1, 0) for win in wins])
    )
    assert set(to_tuples(components_df.drop("season"))) == {
        (team, members[0], len(members))
        for members in ("ABCDEFGH", "XYZ", "MN", "Q")
        for team in members
    }


def test_simulated_title_odds_match_exhaustive_enumeration(spark):
    played_games = [
        make_game("A", "B", 7, 0),
        make_game("C", "D", 3, 3),
        make_game("Guests", "E", 0, 7),
    ]
    remaining_games = [("A", "C"), ("B", "C"), ("C", "B"), ("D", "A"), ("D", "Guests")]
    rows = played_games + [
        make_game(home, away, 50, 0, week=9) for home, away in remaining_games
    ]
    rating = dict.fromkeys("CD", 1500) | {
        "A": 1510,
        "B": 1490,
        "E": 1510,
        "Guests": 1490,
    }

    expected_odds = dict.fromkeys("ABCDE", 0.0)
    expected_wins = dict.fromkeys("ABCDE", 0.0)
    for outcome in product(*((pair, pair[::-1]) for pair in remaining_games)):
        probability = math.prod(
            1 / (1 + 10 ** ((rating[loser] - rating[winner]) / 400))
            for winner, loser in outcome
        )
        winners = [
            winner
            for winner, loser in [("A", "B"), *outcome]
            if "Guests" not in (winner, loser)
        ]
        leaders = multimode(winners)
        for team in expected_odds:
            expected_odds[team] += probability * (team in leaders) / len(leaders)
            expected_wins[team] += probability * [
                "A",
                "E",
                *(winner for winner, _ in outcome),
            ].count(team)

    games_df = results(spark, rows)
    teams_df = make_df(spark, "teams", make_tracked_teams(*expected_wins))
    actual = (
        titles.simulate_title_odds(games_df, teams_df, teams_per_block=2)
        .toPandas()
        .set_index("team")
    )
    assert actual.title_probability.to_dict() == pytest.approx(expected_odds, abs=0.015)
    assert actual.title_probability.sum() == pytest.approx(1)
    assert actual.expected_wins.to_dict() == pytest.approx(expected_wins)
    assert actual.games_left.to_dict() == {"A": 2, "B": 2, "C": 3, "D": 2, "E": 0}

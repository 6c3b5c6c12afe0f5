"""Team rating and win graph queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.games import game_results
from playlake.ratings import adjusted, elo, titles, win_graph
from playlake.sources.tables import read_plays, read_teams


def opponent_adjusted_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted yards per play on offense and defense.

    These estimate what the team would gain and allow against an average opponent that season.
    """
    return adjusted.compute_opponent_adjusted_yards(read_plays(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Colley ratings, which adjust win-loss records for strength of schedule.

    Ratings average 0.5 in each season. Margin of victory is ignored, so running up the score has
    no effect.
    """
    return adjusted.compute_colley_ratings(game_results(read_plays(spark, data_dir)))


def weekly_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Elo ratings for every team, carried over across seasons.

    Returns one row per team and week played. Teams start at 1500, and upsets cause the largest
    rating changes.
    """
    return elo.compute_weekly_elo(game_results(read_plays(spark, data_dir)))


def conference_title_odds(
    spark: SparkSession, data_dir: str, through_week: int = titles.DEFAULT_CUTOFF_WEEK
) -> DataFrame:
    """Estimate each team's expected wins and conference title probability as of midseason.

    Uses actual results up to ``through_week`` and simulates later games from the Elo ratings at
    that cutoff. Probabilities sum to 1 within each conference.
    """
    games = game_results(read_plays(spark, data_dir))
    return titles.simulate_title_odds(games, read_teams(spark, data_dir), through_week)


def win_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on each season's win graph, with edges from loser to winner.

    Wins over higher-ranked opponents count for more. Scores sum to 1 within each season.
    """
    return win_graph.compute_pagerank(game_results(read_plays(spark, data_dir)))


def transitive_win_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances in the win graph from each season's winningest team.

    This allows comparing teams that never played each other. ``hops`` is null for unreachable
    teams.
    """
    return win_graph.compute_win_distances(game_results(read_plays(spark, data_dir)))


def parity_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the win graph.

    Teams in a component all have transitive wins over each other, so ranking them requires a
    rating rather than results alone.
    """
    return win_graph.parity_circles(game_results(read_plays(spark, data_dir)))

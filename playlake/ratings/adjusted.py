"""Ratings computed by solving a linear system over all teams in a season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import all_not_null, sum_columns
from playlake.functions.football import is_scrimmage
from playlake.operators.copies import latest_plays
from playlake.operators.skew import broadcast_if_small
from playlake.ratings.linear_system import solve
from playlake.ratings.win_graph import aggregate_season_matchups, team_node
from playlake.sources import storage

# Shrinks each effect towards 0, as if the team had this many additional, exactly average plays.
RIDGE_PENALTY = 100.0


def compute_opponent_adjusted_yards(
    plays: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate each team's yards per play gained and allowed vs. an average opponent, by season.

    Fits a ridge regression of yards gained on one offense effect and one defense effect per team.
    The fit needs only the play count and total yards of each offense-defense matchup.
    """
    matchup_key = ["season", "offense", "defense"]
    is_eligible = is_scrimmage() & all_not_null("offense", "defense", "yards_gained")
    matchups = storage.checkpoint(
        latest_plays(plays, *matchup_key, "yards_gained", where=is_eligible)
        .groupBy(*matchup_key)
        .agg(F.count("*").alias("plays"), F.sum("yards_gained").alias("yards"))
    )

    def build_node(side: str) -> Column:
        return F.struct("season", F.col(side).alias("team"), F.lit(side).alias("side"))

    def build_edge(src_side: str, dst_side: str) -> Column:
        return F.struct(
            build_node(src_side).alias("source"), build_node(dst_side).alias("target")
        )

    edge_pair = F.array(
        build_edge("offense", "defense"), build_edge("defense", "offense")
    )
    edges = matchups.select("season", F.inline(edge_pair), "plays", "yards")
    season_means = matchups.groupBy("season").agg(
        (F.sum("yards") / F.sum("plays")).alias("mean")
    )
    equations = (
        edges.groupBy("season", F.col("source").alias("node"))
        .agg(*sum_columns("plays", "yards"))
        .join(broadcast_if_small(season_means), "season")
        .withColumn("diagonal", F.col("plays") + penalty)
        .withColumn("right_side", F.col("yards") - F.col("plays") * F.col("mean"))
    )
    effects = solve(
        equations, edges.selectExpr("source", "target", "plays AS weight"), penalty
    )

    def sum_for_side(side: str, column: str) -> Column:
        return F.sum(F.when(F.col("node.side") == side, F.col(column)).otherwise(0))

    return (
        equations.join(effects, "node")
        .groupBy("season", "node.team", "mean")
        .agg(
            sum_for_side("offense", "plays").alias("offense_plays"),
            sum_for_side("defense", "plays").alias("defense_plays"),
            (F.col("mean") + sum_for_side("offense", "value")).alias("adj_offense_ypp"),
            (F.col("mean") + sum_for_side("defense", "value")).alias("adj_defense_ypp"),
        )
        .drop("mean")
    )


def compute_colley_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's Colley rating and mean opponent rating, by season.

    The method of Colley (2002) uses only wins and losses, and ratings average 0.5. For every team,
    ``(2 + games) * rating - sum of opponents' ratings = 1 + (wins - losses) / 2``.
    """
    matchups = aggregate_season_matchups(games)
    equations = (
        matchups.groupBy(team_node("team").alias("node"))
        .agg(*sum_columns("games", "wins", "losses"))
        .withColumn("diagonal", 2 + F.col("games"))
        .withColumn("right_side", 1 + (F.col("wins") - F.col("losses")) / 2)
    )
    off_diagonal = matchups.select(
        team_node("team").alias("source"),
        team_node("opponent").alias("target"),
        (-F.col("games")).alias("weight"),
    )
    # Rearranging a team's equation gives the sum of its opponents' ratings.
    opponent_rating_sum = F.col("diagonal") * F.col("value") - F.col("right_side")
    return equations.join(solve(equations, off_diagonal, dominance=2), "node").select(
        "node.*",
        "games",
        "wins",
        "losses",
        F.col("value").alias("rating"),
        (opponent_rating_sum / F.col("games")).alias("schedule_strength"),
    )

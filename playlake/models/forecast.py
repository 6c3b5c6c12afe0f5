"""Forecast each game's margin using only data available before the week it is played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import clip
from playlake.functions.football import has_type
from playlake.models import HELD_OUT_SEASON
from playlake.models.linear import fit_linear
from playlake.operators.games import (
    game_results,
    explode_game_sides,
    home_edge,
    home_margin,
)
from playlake.operators.skew import find_crowded, look_up
from playlake.ratings.linear_system import solve
from playlake.schemas import GAME_KEY, WEEK_KEY
from playlake.sources import storage

# Fraction by which a game's weight decays each season.
SEASON_DECAY = 0.2

# Shrink team strength towards 0 with a prior equivalent to this many evenly matched games.
PRIOR_GAMES = 3

# Cap edges at this many points, since larger blowouts add no information about strength.
MAX_EDGE = 35

# Home-team performance metrics and their approximate value in points per unit.
_EDGE_WEIGHTS = {"margin": 1, "ppa_edge": 65, "yards_edge": 10}

# Solver convergence tolerance, in points of strength.
_STRENGTH_TOLERANCE = 0.25


def forecast_margins(plays: DataFrame, season: int = HELD_OUT_SEASON) -> DataFrame:
    """Return the home team's actual ``margin`` and ``predicted_margin`` for each game in a season.

    Preseason strengths are fitted jointly for all teams on all earlier seasons, then updated weekly
    by how each team performed relative to what those strengths predicted. The mapping from strength
    difference to margin, including home-field advantage, is fitted on the earlier seasons.
    """
    games, stats = storage.checkpoint_with_aggregates(
        _game_edges(plays.where(F.col("season") <= season)),
        seasons=F.collect_set("season"),
    )
    team_games = explode_game_sides(games).withColumn(
        "sign", F.expr("if(team = home, 1, -1)")
    )
    strengths = _pregame_strengths(
        team_games, _fit_preseason_strengths(team_games, stats["seasons"])
    )
    join_keys = ["team", *WEEK_KEY]
    matchups = storage.checkpoint(
        look_up(team_games, strengths, join_keys, find_crowded(team_games, join_keys))
        .groupBy(*GAME_KEY, "margin")
        .agg(F.expr("sum(sign * strength) AS advantage"))
    )
    prior_matchups = matchups.where(F.col("season") < season)
    examples = prior_matchups.selectExpr("advantage", "margin AS label", "1 AS weight")
    predicted = fit_linear(examples, ["advantage"], penalty=2000).value()
    return matchups.where(F.col("season") == season).select(
        *GAME_KEY, "margin", F.round(predicted, 6).alias("predicted_margin")
    )


def _game_edges(plays: DataFrame) -> DataFrame:
    """Extend ``game_results`` with the home team's performance ``edge`` in points.

    The final margin is noisy, so it is averaged with per-play metrics where available. Long gains
    are also noisy, so they are clipped.
    """
    clipped_yards = F.when(has_type("Rush", "Pass"), clip("yards_gained", -5, 15))
    games = game_results(
        plays,
        ppa_edge=home_edge(clip("ppa", -10, 10)),
        yards_edge=home_edge(clipped_yards),
    )
    metric_points = [
        clip(f"{metric} * {weight}", -MAX_EDGE, MAX_EDGE)
        for metric, weight in _EDGE_WEIGHTS.items()
    ]
    non_null_count = sum(points.isNotNull().cast("int") for points in metric_points)
    edge = sum(map(F.zeroifnull, metric_points)) / non_null_count
    return games.withColumn("margin", home_margin()).withColumn("edge", edge)


def _fit_preseason_strengths(team_games: DataFrame, seasons: list[int]) -> DataFrame:
    """Fit the preseason strength (``opening``) per team and season, with its ``weight`` in games.

    Each season is a ridge regression of earlier seasons' edges on the two teams' strengths. The
    regressions share no unknowns, so they are solved together as one linear system.
    """
    matchups = storage.checkpoint(
        team_games.groupBy("team", "opponent", F.col("season").alias("played_in"))
        .agg(F.count("*").alias("games"), F.expr("sum(sign * edge) AS edges"))
        .withColumn("season", F.explode(F.lit(seasons).cast("array<int>")))
        .where("played_in < season")
        .withColumn(
            "fading", F.expr(f"pow({1 - SEASON_DECAY}, bigint(season) - played_in)")
        )
        .groupBy(
            F.expr("(season, team) AS source"),
            F.expr("(season, opponent AS team) AS target"),
        )
        .agg(
            F.expr("sum(fading * games) AS games"),
            F.expr("sum(fading * edges) AS edges"),
        )
    )
    equations = matchups.groupBy(F.col("source").alias("node")).agg(
        (F.sum("games") + PRIOR_GAMES).alias("diagonal"),
        F.sum("edges").alias("right_side"),
    )
    off_diagonal = matchups.selectExpr("source", "target", "-games AS weight")
    solution = solve(
        equations, off_diagonal, dominance=PRIOR_GAMES, tolerance=_STRENGTH_TOLERANCE
    )
    return equations.join(solution, "node").selectExpr(
        "node.*", "value AS opening", "diagonal AS weight"
    )


def _pregame_strengths(
    team_games: DataFrame, preseason_strengths: DataFrame
) -> DataFrame:
    """Compute each team's ``strength`` going into each week in which it played."""
    join_keys = ["season", "opponent"]
    opponents = preseason_strengths.selectExpr("season", "team AS opponent", "opening")
    prior_weeks = (
        Window.partitionBy("team", "season")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    games, edge_sum = (
        F.zeroifnull(F.sum(name).over(prior_weeks)) for name in ("games", "shown")
    )
    weight = F.coalesce("weight", F.lit(PRIOR_GAMES))
    strength = (weight * F.zeroifnull("opening") + edge_sum) / (weight + games)
    return (
        look_up(
            team_games,
            opponents,
            join_keys,
            find_crowded(team_games, join_keys),
            "left",
        )
        .groupBy("team", *WEEK_KEY)
        .agg(
            F.count("*").alias("games"),
            F.expr("sum(sign * edge + zeroifnull(opening)) AS shown"),
        )
        .join(preseason_strengths, ["season", "team"], "left")
        .select("team", *WEEK_KEY, strength.alias("strength"))
    )

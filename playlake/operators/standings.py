"""Win-loss records and standings derived from game results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import alias_columns, sum_columns
from playlake.operators.games import explode_game_sides
from playlake.operators.order_stats import with_rank
from playlake.operators.sequences import OrderedGroups
from playlake.operators.skew import find_crowded, look_up
from playlake.sources import storage

# Standard Pythagorean expectation exponent for football.
PYTHAGOREAN_EXPONENT = 2.37

# A game is close if one touchdown with a two-point conversion would have tied it.
CLOSE_MARGIN = 8


def _win_loss_aggregates() -> dict[str, Column]:
    """Return win, loss, tie and point aggregates for the output of ``explode_game_sides``."""
    return {
        "wins": F.count_if("won"),
        "losses": F.count_if("lost"),
        "ties": F.count_if(~F.col("won") & ~F.col("lost")),
        "points_for": F.sum("points_for"),
        "points_against": F.sum("points_against"),
    }


def conference_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each conference team's record, points, longest win streak and place by season.

    Teams are ranked by conference wins, then fewest conference losses, then overall wins.
    """
    conferences = teams.where(F.isnotnull("conference")).select("team", "conference")
    opponents = conferences.toDF("opponent", "opponent_conference")
    team_games = storage.checkpoint(explode_game_sides(games))
    member_games = look_up(
        team_games, conferences, ["team"], find_crowded(team_games, ["team"])
    )
    team_games = storage.checkpoint(
        look_up(
            member_games,
            opponents,
            ["opponent"],
            find_crowded(team_games, ["opponent"]),
            "left",
        )
        .withColumn("in_conference", F.equal_null("conference", "opponent_conference"))
        .drop("opponent", "opponent_conference", "winner")
    )
    record_aggs = {
        **_win_loss_aggregates(),
        "conference_wins": F.count_if(F.col("won") & F.col("in_conference")),
        "conference_losses": F.count_if(F.col("lost") & F.col("in_conference")),
    }
    group_cols = ["season", "team"]
    order_cols = ["week", "game_id", "home", "away"]
    records = (
        OrderedGroups.of(
            team_games, group_cols, order_cols, find_crowded(team_games, group_cols)
        )
        # Gaps and islands: wins in the same streak share a running count of non-wins.
        .running(streak=(~F.col("won")).cast("int"))
        .rows()
        .groupBy(*group_cols, "conference", "streak")
        .agg(*alias_columns(record_aggs))
        .groupBy(*group_cols, "conference")
        .agg(*sum_columns(*record_aggs), F.max("wins").alias("longest_win_streak"))
    )
    rank_key = F.struct("conference_wins", -F.col("conference_losses"), "wins")
    return with_rank(
        storage.checkpoint(records), "place", ["season", "conference"], rank_key
    )


def expected_wins(
    games: DataFrame, exponent: float = PYTHAGOREAN_EXPONENT
) -> DataFrame:
    """Compute each team's record and Pythagorean expected wins by season.

    ``luck`` is actual wins (ties count as half) minus ``expected_wins``. Both are null if no game
    had any points. Close wins and losses are included because they explain most of the difference.
    """
    is_close = (
        F.abs(F.col("points_for").cast("bigint") - F.col("points_against"))
        <= CLOSE_MARGIN
    )
    scored, allowed = (
        F.pow(F.greatest(column, F.lit(0)), exponent)
        for column in ("points_for", "points_against")
    )
    return (
        explode_game_sides(games)
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("games"),
            *alias_columns(_win_loss_aggregates()),
            F.count_if(is_close & F.col("won")).alias("close_wins"),
            F.count_if(is_close & F.col("lost")).alias("close_losses"),
        )
        .withColumn(
            "expected_wins", F.col("games") * F.try_divide(scored, scored + allowed)
        )
        .withColumn("luck", F.expr("wins + ties / 2 - expected_wins"))
    )


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Compute each team's all-time record and most recent meeting against each opponent."""
    margin = F.col("points_for").cast("bigint") - F.col("points_against")
    latest_game = F.max(
        F.struct("season", "week", "game_id", "home", margin.alias("margin"))
    )
    last_meeting = {
        f"last_{name}": latest_game[name] for name in ("season", "week", "margin")
    }
    return (
        explode_game_sides(games)
        .groupBy("team", "opponent")
        .agg(
            F.count("*").alias("games"),
            *alias_columns(_win_loss_aggregates() | last_meeting),
        )
    )

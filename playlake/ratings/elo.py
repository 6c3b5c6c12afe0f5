"""Weekly Elo ratings, carried over across seasons.

The ``turn`` column is a sequential week index across all seasons. Each graph node is a
``(turn, team)`` pair, and its edges are the team's matchups in that week.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.frames import create_empty_df, create_small_df, union_all
from playlake.functions.columns import alias_columns, sum_columns
from playlake.operators.games import explode_game_sides
from playlake.ratings.graph import STEPS_PER_CHECKPOINT, Edges
from playlake.schemas import WEEK_KEY, to_ddl
from playlake.sources import storage

INITIAL_RATING = 1500.0
K_FACTOR = 20.0

# The rating difference at which the higher-rated team has 10:1 odds of winning.
SCALE = 400

WEEKLY_RATINGS_SCHEMA = {
    "team": "string",
    "season": "int",
    "week": "int",
    "games": "bigint",
    "rating_before": "double",
    "rating_after": "double",
}


def compute_weekly_elo(games: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """Compute each team's Elo rating before and after every week in which it played.

    All games in a week use the ratings from the start of that week, and a rating changes by
    ``k_factor`` times the mean of actual minus expected score. Weeks are therefore processed
    sequentially, with all teams in a week updated in parallel. Between checkpoints, weekly results
    accumulate in each team's ``history`` array to avoid recomputation. Teams with no games in a
    batch of weeks skip that batch and are not shuffled.
    """
    matchups, num_weeks = _build_weekly_matchups(games)
    empty_history = F.array().cast(f"ARRAY<STRUCT<{to_ddl(WEEKLY_RATINGS_SCHEMA)}>>")
    histories = [create_empty_df(games.sparkSession, WEEKLY_RATINGS_SCHEMA)]
    with Edges(matchups) as edges:
        teams = edges.rows.groupBy("source.team").agg(
            F.expr(
                f"sort_array(collect_set(turn div {STEPS_PER_CHECKPOINT})) AS stretches"
            ),
            F.lit(INITIAL_RATING).alias("rating"),
        )
        for batch_index, week_indices in enumerate(
            batched(range(num_weeks), STEPS_PER_CHECKPOINT)
        ):
            teams = teams.where(F.array_max("stretches") >= batch_index)
            teams = edges.compact(teams).withColumn("history", empty_history)
            is_active = F.array_contains("stretches", batch_index)
            active = teams.where(is_active).withColumn(
                "node", _node(F.lit(week_indices[0]), "team")
            )
            # Redundant with the join key, but avoids scanning edges from other weeks.
            week_filter = f"turn >= {week_indices[0]} AND turn <= {week_indices[-1]}"
            for _ in week_indices:
                active = _update_ratings(
                    edges.leaving(active, "left", where=week_filter), k_factor
                )
            updated = active.select("node.team", "stretches", "rating", "history")
            teams = storage.checkpoint(updated.unionByName(teams.where(~is_active)))
            histories.append(teams.select(F.inline("history")))
    return union_all(histories)


def _node(week_index: Column, team_column: str) -> Column:
    return F.struct(week_index.alias("turn"), F.col(team_column).alias("team"))


def _build_weekly_matchups(games: DataFrame) -> tuple[DataFrame, int]:
    """Return the matchup edges, with ``games`` and actual score ``earned``, and the week count."""
    actual_score = F.when(F.col("won"), 1.0).when(F.col("lost"), 0.0).otherwise(0.5)
    matchups, aggregates = storage.checkpoint_with_aggregates(
        explode_game_sides(games)
        .groupBy(*WEEK_KEY, "team", "opponent")
        .agg(F.count("*").alias("games"), F.sum(actual_score).alias("earned")),
        weeks=F.sort_array(F.collect_set(F.struct(*WEEK_KEY))),
    )
    week_lookup = create_small_df(
        games.sparkSession,
        ((week_index, *week) for week_index, week in enumerate(aggregates["weeks"])),
        {"turn": "int", "season": "int", "week": "int"},
    )
    endpoints = {
        "source": _node(F.col("turn"), "team"),
        "target": _node(F.col("turn"), "opponent"),
    }
    edges = (
        matchups.join(week_lookup, list(WEEK_KEY))
        .withColumns(endpoints)
        .drop("team", "opponent")
    )
    return edges, len(aggregates["weeks"])


def _update_ratings(matchups: DataFrame, k_factor: float) -> DataFrame:
    """Advance the ratings by one week, given teams left-joined to that week's matchups."""
    # Each window partition holds both sides of a matchup, so the sum yields the opponent's rating.
    rating_sum = (
        "sum(rating) OVER (PARTITION BY least(node, target), greatest(node, target))"
    )
    expected_score = f"games / (1 + pow(10, ({rating_sum} - 2 * rating) / {SCALE}))"
    new_rating = f"rating + coalesce({k_factor}D * surprise / games, 0)"
    entry = f"(node.team, season, week, games, rating AS rating_before, {new_rating} AS rating_after)"
    week_columns = alias_columns({"season": "max(season)", "week": "max(week)"})
    return (
        matchups.selectExpr("*", f"earned - {expected_score} AS surprise")
        .groupBy("node", "stretches", "rating", "history")
        .agg(*week_columns, *sum_columns("games", "surprise"))
        .selectExpr(
            "(node.turn + 1 AS turn, node.team) AS node",
            "stretches",
            f"{new_rating} AS rating",
            f"if(games IS NULL, history, array_append(history, {entry})) AS history",
        )
    )

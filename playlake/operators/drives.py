"""Drive-level metrics and play sequence analysis on deduplicated plays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playlake.frames import create_small_df
from playlake.functions import football
from playlake.functions.columns import alias_columns, all_not_null, fraction_where
from playlake.operators.copies import latest_plays, build_play_sequences
from playlake.operators.order_stats import mark_median_rows, median
from playlake.sources import storage

RED_ZONE_YARDS = 20
MAX_INTERVAL_SECONDS = 60
MAX_SEQUENCE_LENGTH = 4

SCORING_CHAIN_SCHEMA = {
    "down": "int",
    "distance_band": "string",
    "zone": "int",
    "plays": "bigint",
    "score_probability": "double",
}


def drive_summaries(plays: DataFrame) -> DataFrame:
    """Return one row per drive with its offense, starting position, yardage and outcome."""
    start_state = F.struct(
        "season",
        F.col("offense").alias("team"),
        F.col("period").alias("start_period"),
        F.col("yards_to_goal").alias("start_yards_to_goal"),
    )
    drive_plays = latest_plays(
        plays,
        "drive_id",
        "play_number",
        "play_type",
        "scoring",
        start_state.alias("start"),
        football.yards_or_zero().alias("yards"),
        football.gains_distance().alias("is_first_down"),
        where=F.isnotnull("drive_id") & football.is_scrimmage(),
    )
    sort_key = F.struct("play_number", "play_id")
    metrics = {
        "last_play_type": F.max_by("play_type", sort_key),
        "plays": F.count("*"),
        "yards": F.sum("yards"),
        "first_downs": F.count_if("is_first_down"),
        "scored": F.count_if("scoring") > 0,
    }
    return (
        drive_plays.groupBy("game_id", "drive_id")
        .agg(F.min_by("start", sort_key).alias("start"), *alias_columns(metrics))
        .select("game_id", "drive_id", "start.*", *metrics)
    )


def red_zone_efficiency(plays: DataFrame) -> DataFrame:
    """Compute red zone trips, scores and scoring rates per offense and season."""
    red_zone_trips = (
        latest_plays(
            plays,
            "drive_id",
            F.col("offense").alias("team"),
            "season",
            F.col("yards_to_goal").between(1, RED_ZONE_YARDS).alias("in_red_zone"),
            football.drive_points().alias("points"),
            where=all_not_null("drive_id", "offense") & football.is_scrimmage(),
        )
        .where("in_red_zone OR points > 0")
        .groupBy("game_id", "drive_id", "team", "season")
        .agg(F.bool_or("in_red_zone").alias("is_trip"), F.max("points").alias("points"))
        .where("is_trip")
    )
    is_touchdown = F.col("points") == football.TOUCHDOWN_POINTS
    is_field_goal = F.col("points") == football.FIELD_GOAL_POINTS
    return red_zone_trips.groupBy("team", "season").agg(
        F.count("*").alias("trips"),
        F.count_if(is_touchdown).alias("touchdowns"),
        F.count_if(is_field_goal).alias("field_goals"),
        fraction_where(is_touchdown).alias("touchdown_rate"),
        fraction_where(is_touchdown | is_field_goal).alias("score_rate"),
    )


def points_off_turnovers(plays: DataFrame) -> DataFrame:
    """Compute takeaways and the points scored on the resulting drives per team and season.

    Turnovers are keyed by the defense and next drive number, and scores by the offense and current
    drive number, so one aggregation matches them without a self-join. Scores in a later half or
    overtime period are not credited to the takeaway, because possession resets.
    """
    drive_number = F.col("drive_number").cast("bigint")
    points = football.drive_points()
    is_takeaway = football.is_turnover()
    scored_in_later_half = (
        "min(half) FILTER (WHERE points > 0) > max(half) FILTER (WHERE is_takeaway)"
    )
    takeaway_drives = (
        latest_plays(
            plays,
            "season",
            F.when(is_takeaway, F.col("defense"))
            .otherwise(F.col("offense"))
            .alias("team"),
            F.when(is_takeaway, drive_number + 1)
            .otherwise(drive_number)
            .alias("drive"),
            is_takeaway.alias("is_takeaway"),
            points.alias("points"),
            F.expr("if(period > 4, period, (period + 1) div 2) AS half"),
            where=all_not_null("drive_number", "offense", "defense")
            & (is_takeaway | (points > 0)),
        )
        .groupBy("game_id", "drive", "team", "season")
        .agg(
            F.bool_or("is_takeaway").alias("is_takeaway"),
            F.expr(f"if({scored_in_later_half}, 0, max(points)) AS points"),
        )
        .where("is_takeaway")
    )
    return takeaway_drives.groupBy("team", "season").agg(
        F.count("*").alias("takeaways"),
        F.count_if(F.col("points") == football.TOUCHDOWN_POINTS).alias("touchdowns"),
        F.count_if(F.col("points") == football.FIELD_GOAL_POINTS).alias("field_goals"),
        F.sum("points").alias("points"),
        F.avg("points").alias("points_per_takeaway"),
    )


def offensive_tempo(plays: DataFrame) -> DataFrame:
    """Summarize game-clock seconds between consecutive plays in a drive, per offense and season."""
    drives = build_play_sequences(
        plays,
        "drive_id",
        "season",
        F.col("offense").alias("team"),
        F.col("play_number").cast("bigint").alias("play_number"),
        "period",
        football.seconds_left_in_period().alias("seconds_left"),
        where=all_not_null("drive_id", "play_number", "offense")
        & football.is_scrimmage(),
        within=["drive_id", "season", "team"],
        order=["play_number"],
    )
    interval_counts = (
        drives.neighbours(F.struct("play_number", "period", "seconds_left"), before=-1)
        .rows()
        .where("play_number = before.play_number + 1 AND period = before.period")
        .withColumn("seconds", F.col("before.seconds_left") - F.col("seconds_left"))
        .where(F.col("seconds").between(1, MAX_INTERVAL_SECONDS))
        .groupBy("team", "season", "seconds")
        .count()
    )
    return (
        mark_median_rows(interval_counts, ["team", "season"], "seconds", "count")
        .groupBy("team", "season")
        .agg(
            F.sum("count").alias("intervals"),
            (F.sum(F.col("seconds") * F.col("count")) / F.sum("count")).alias(
                "avg_seconds"
            ),
            median("seconds").alias("median_seconds"),
        )
    )


def find_frequent_sequences(
    plays: DataFrame, min_support_percent: int = 1
) -> DataFrame:
    """Find play-type n-grams (n = 2 to 4) in at least ``min_support_percent`` percent of drives."""
    drives = build_play_sequences(
        plays,
        "drive_id",
        "play_number",
        "play_type",
        "scoring",
        where=all_not_null("drive_id", "play_number", "play_type")
        & football.is_scrimmage(),
        within=["drive_id"],
        order=["play_number"],
    )
    lead_offsets = {
        f"type_{offset}": offset for offset in range(1, MAX_SEQUENCE_LENGTH)
    }
    type_columns = ["play_type", *lead_offsets]
    ngrams = [
        F.when(F.isnotnull(last_column), F.array(*type_columns[: offset + 1]))
        for last_column, offset in lead_offsets.items()
    ]
    # Every drive emits the empty n-gram, so its aggregated row gives the total drive count.
    counts_by_drive = (
        drives.neighbours("play_type", **lead_offsets)
        .totals(scores=F.zeroifnull(F.col("scoring").cast("int")))
        .rows()
        .withColumn("play_types", F.explode(F.array(F.array(), *ngrams)))
        .where(F.isnotnull("play_types"))
        .groupBy("game_id", "drive_id", "scores", "play_types")
        .count()
    )
    ngram_stats, aggregates = storage.checkpoint_with_aggregates(
        counts_by_drive.groupBy("play_types").agg(
            F.count("*").alias("drives"),
            F.sum("count").alias("occurrences"),
            fraction_where(F.col("scores") > 0).alias("scoring_share"),
        ),
        all_drives=F.zeroifnull(F.max("drives")),
    )
    is_frequent = (
        F.col("drives") * 100 >= min_support_percent * aggregates["all_drives"]
    )
    return ngram_stats.where((F.size("play_types") > 0) & is_frequent)


def compute_scoring_probabilities(plays: DataFrame) -> DataFrame:
    """Compute the probability that a drive scores from each down, distance band and field zone.

    Drives are modelled as an absorbing Markov chain. Spark counts the transitions. There are at
    most 4 x 4 x 10 states, so the resulting linear system is solved exactly on the driver.
    """
    state = F.struct("down", football.distance_band(), football.field_zone())
    has_valid_state = (
        football.has_regular_down() & (F.col("distance") >= 1) & football.is_on_field()
    )
    transitions = (
        build_play_sequences(
            plays,
            "drive_id",
            "play_number",
            "scoring",
            state.alias("state"),
            where=all_not_null("drive_id", "play_number") & has_valid_state,
            within=["drive_id"],
            order=["play_number"],
        )
        .neighbours("state", next_state=1)
        .rows()
        .groupBy("state", "next_state")
        .agg(F.count("*").alias("plays"), F.count_if("scoring").alias("scores"))
    )
    return create_small_df(
        plays.sparkSession,
        _solve_markov_chain(transitions.collect()),
        SCORING_CHAIN_SCHEMA,
    )


def _solve_markov_chain(transitions: list[Row]) -> list[tuple]:
    """Return one tuple per state with its fields, play count and scoring probability."""
    states = sorted({tuple(row.state) for row in transitions})
    state_index = {state: i for i, state in enumerate(states)}
    visit_counts = np.zeros(len(states))
    score_counts = np.zeros(len(states))
    transition_counts = np.zeros((len(states), len(states)))
    for row in transitions:
        visit_counts[state_index[row.state]] += row.plays
        if row.next_state is None:
            score_counts[state_index[row.state]] += row.scores
        else:
            transition_counts[
                state_index[row.state], state_index[row.next_state]
            ] += row.plays
    probabilities = np.linalg.solve(
        np.diag(visit_counts) - transition_counts, score_counts
    ).clip(0, 1)
    return [
        (*state, int(visit_counts[i]), float(probabilities[i]))
        for state, i in state_index.items()
    ]

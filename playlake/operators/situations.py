"""Offensive play calling and efficiency by down, distance and score, over deduplicated plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import (
    alias_columns,
    all_not_null,
    fraction_where,
    sum_columns,
)
from playlake.operators.copies import latest_plays
from playlake.operators.order_stats import mark_median_rows, median
from playlake.sources import storage

# Lead above which a play counts as garbage time, for each quarter after the first.
GARBAGE_TIME_LEAD = {2: 38, 3: 28, 4: 22}

# Added to the yards to goal to get the field goal distance: the hold plus the end zone.
FIELD_GOAL_EXTRA_YARDS = 17


def compute_down_distance_efficiency(plays: DataFrame) -> DataFrame:
    """Compute league-wide yards, success and conversion rates by season, down and distance band."""
    group_keys = ["season", "down", "distance_band"]
    is_valid = football.has_regular_down() & (F.col("distance") >= 1)
    columns = ("season", "down", "distance", "yards_gained", "ppa")
    yards_histogram = (
        latest_plays(plays, *columns, where=is_valid & F.isnotnull("yards_gained"))
        .withColumn("distance_band", football.distance_band())
        .groupBy(*group_keys, "yards_gained")
        .agg(
            F.count("*").alias("plays"),
            F.count_if(football.is_success()).alias("successes"),
            F.count_if(football.gains_distance()).alias("conversions"),
            F.sum("ppa").alias("ppa"),
            F.count("ppa").alias("with_ppa"),
        )
    )
    total_plays = F.sum("plays")
    return (
        mark_median_rows(yards_histogram, group_keys, "yards_gained", "plays")
        .groupBy(*group_keys)
        .agg(
            total_plays.alias("plays"),
            (F.sum(F.col("yards_gained") * F.col("plays")) / total_plays).alias(
                "avg_yards"
            ),
            median("yards_gained").alias("median_yards"),
            (F.sum("successes") / total_plays).alias("success_rate"),
            (F.sum("conversions") / total_plays).alias("conversion_rate"),
            F.try_divide(F.sum("ppa"), F.sum("with_ppa")).alias("avg_ppa"),
        )
    )


def fourth_down_choice() -> Column:
    """Return ``punt``, ``field_goal`` or ``go``; null for penalties, stoppages or unknown types."""
    return (
        F.when(football.has_type("Punt"), "punt")
        .when(football.has_type("Field Goal"), "field_goal")
        .when(football.has_type(*football.OFFENSIVE_TYPES), "go")
    )


def is_fourth_down_decision() -> Column:
    """Return whether a play is a valid fourth down with a known offense and choice."""
    is_valid = (F.col("down") == 4) & (F.col("distance") >= 1) & football.is_on_field()
    return is_valid & F.isnotnull("offense") & fourth_down_choice().isNotNull()


def summarize_fourth_down_decisions(plays: DataFrame) -> DataFrame:
    """Count fourth-down choices per team-season, with expected attempts at league-average rates."""
    situation_keys = ["to_go", "zone"]
    choice = F.col("choice")
    counts = {
        "fourth_downs": F.count("*"),
        "punts": F.count_if(choice == "punt"),
        "field_goals": F.count_if(choice == "field_goal"),
        "attempts": F.count_if(choice == "go"),
        "conversions": F.count_if((choice == "go") & F.col("converted")),
    }
    by_situation = storage.checkpoint(
        latest_plays(
            plays,
            F.col("offense").alias("team"),
            "season",
            F.least("distance", F.lit(10)).alias("to_go"),
            football.field_zone().alias("zone"),
            fourth_down_choice().alias("choice"),
            football.gains_distance().alias("converted"),
            where=is_fourth_down_decision(),
        )
        .groupBy("team", "season", *situation_keys)
        .agg(*alias_columns(counts))
    )
    go_rate = F.sum("attempts") / F.sum("fourth_downs")
    # Safe to broadcast: at most 100 rows (10 distances x 10 zones).
    league_rates = F.broadcast(
        by_situation.groupBy(*situation_keys).agg(go_rate.alias("go_rate"))
    )
    expected_attempts = F.sum(F.col("fourth_downs") * F.col("go_rate"))
    return (
        by_situation.join(league_rates, situation_keys)
        .groupBy("team", "season")
        .agg(*sum_columns(*counts), expected_attempts.alias("expected_attempts"))
    )


def compute_field_goal_accuracy(plays: DataFrame) -> DataFrame:
    """Compute actual and expected field goals per team-season, using league rates by zone."""
    is_attempt = football.has_type("Field Goal") & football.is_on_field()
    by_zone = storage.checkpoint(
        latest_plays(
            plays,
            F.col("offense").alias("team"),
            "season",
            "scoring",
            football.field_zone().alias("zone"),
            (F.col("yards_to_goal") + FIELD_GOAL_EXTRA_YARDS).alias("length"),
            where=is_attempt & all_not_null("offense", "scoring"),
        )
        .groupBy("team", "season", "zone")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("scoring").alias("made"),
            F.max(F.when(F.col("scoring"), F.col("length"))).alias("longest"),
        )
    )
    # Safe to broadcast: at most 10 rows (one per zone).
    league_rates = F.broadcast(
        by_zone.groupBy("zone").agg(F.expr("sum(made) / sum(attempts) AS rate"))
    )
    return (
        by_zone.join(league_rates, "zone")
        .groupBy("team", "season")
        .agg(
            *sum_columns("attempts", "made"),
            F.expr("sum(attempts * rate) AS expected_made"),
            F.max("longest").alias("longest"),
        )
    )


def compute_garbage_time_splits(plays: DataFrame) -> DataFrame:
    """Split each offense's season into competitive play (``open``) and garbage time (``decided``).

    Backups and clock-killing calls make the late plays of a blowout unrepresentative. A play with
    an unknown period or score counts as ``open``.
    """
    threshold_cases = " ".join(
        f"WHEN {period} THEN {lead}" for period, lead in GARBAGE_TIME_LEAD.items()
    )
    is_garbage_time = F.abs(football.offense_lead()) > F.expr(
        f"CASE period {threshold_cases} END"
    )
    is_offensive = football.is_scrimmage() & football.has_type(
        *football.OFFENSIVE_TYPES
    )
    plays_with_phase = latest_plays(
        plays,
        F.col("offense").alias("team"),
        "season",
        F.when(is_garbage_time, "decided").otherwise("open").alias("phase"),
        football.yards_or_zero().alias("yards"),
        football.is_success().alias("is_success"),
        "ppa",
        where=is_offensive & F.isnotnull("offense"),
    )
    return plays_with_phase.groupBy("team", "season", "phase").agg(
        F.count("*").alias("plays"),
        F.avg("yards").alias("yards_per_play"),
        fraction_where(F.col("is_success")).alias("success_rate"),
        F.avg("ppa").alias("avg_ppa"),
    )


def compute_rush_pass_splits(plays: DataFrame) -> DataFrame:
    """Compute rush and pass statistics by team, season and score state. Sacks count as passes."""
    lead = football.offense_lead()
    score_state = (
        F.when(lead > 0, "leading")
        .when(lead == 0, "tied")
        .when(lead < 0, "trailing")
        .otherwise("unknown")
    )
    rush_pass_plays = latest_plays(
        plays,
        F.col("offense").alias("team"),
        "season",
        score_state.alias("score_state"),
        football.has_type("Rush").alias("is_rush"),
        "yards_gained",
        "ppa",
        where=F.isnotnull("offense")
        & football.is_scrimmage()
        & football.is_rush_or_pass(),
    )
    is_rush = F.col("is_rush")
    yards = F.col("yards_gained")
    ppa = F.col("ppa")
    return rush_pass_plays.groupBy("team", "season", "score_state").agg(
        F.count_if(is_rush).alias("rushes"),
        F.count_if(~is_rush).alias("passes"),
        fraction_where(~is_rush).alias("pass_rate"),
        F.avg(F.when(is_rush, yards)).alias("yards_per_rush"),
        F.avg(F.when(~is_rush, yards)).alias("yards_per_pass"),
        F.avg(F.when(is_rush, ppa)).alias("ppa_per_rush"),
        F.avg(F.when(~is_rush, ppa)).alias("ppa_per_pass"),
    )

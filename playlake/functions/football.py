"""Football rules as column expressions over play data.

Unless stated otherwise, an expression is null if a required input column is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.columns import all_not_null

BIG_PLAY_YARDS = 20

# Touchdown points include the extra point.
TOUCHDOWN_POINTS = 7
FIELD_GOAL_POINTS = 3

# Percent of the distance that a play must gain on each down to count as a success.
SUCCESS_PERCENT = {1: 50, 2: 70, 3: 100, 4: 100}

# The source's standard play types and their categories.
STANDARD_TYPES = (
    "Rush",
    "Pass",
    "Sack",
    "Interception",
    "Fumble",
    "Penalty",
    "Punt",
    "Field Goal",
    "Kickoff",
    "Extra Point",
    "Timeout",
    "End Period",
)
PASSING_TYPES = ("Pass", "Sack", "Interception")
OFFENSIVE_TYPES = ("Rush", "Pass", "Sack", "Interception", "Fumble")
TURNOVER_TYPES = ("Interception", "Fumble")
SPECIAL_TEAMS_TYPES = ("Punt", "Field Goal", "Kickoff", "Extra Point")


def has_play_key() -> Column:
    """True if both key columns, ``game_id`` and ``play_id``, are non-null."""
    return all_not_null("game_id", "play_id")


def is_scrimmage() -> Column:
    """True if the play has a down and a distance, regardless of play type."""
    return all_not_null("down", "distance")


def has_type(*play_types: str) -> Column:
    """True if ``play_type`` exactly matches one of the given types."""
    return F.col("play_type").isin(*play_types)


def is_turnover() -> Column:
    """True if the offense lost the ball on an interception or a fumble."""
    return has_type(*TURNOVER_TYPES)


def is_rush_or_pass() -> Column:
    """True if the play is a rush or a dropback, including sacks and interceptions."""
    return has_type("Rush", *PASSING_TYPES)


def has_regular_down() -> Column:
    """True if ``down`` is in the valid range of 1 to 4."""
    return F.expr("down >= 1 AND down <= 4")


def is_on_field() -> Column:
    """True if the ball is between the goal lines (1 to 99 yards to goal)."""
    return F.expr("yards_to_goal >= 1 AND yards_to_goal <= 99")


def is_success() -> Column:
    """True if the play gained the percentage of the distance required for its down.

    Never null: null yardage or an invalid down yields false.
    """
    cases = " ".join(
        f"WHEN {down} THEN {percent}" for down, percent in SUCCESS_PERCENT.items()
    )
    threshold = f"bigint(distance) * CASE down {cases} END"
    return F.expr(f"coalesce(bigint(yards_gained) * 100 >= {threshold}, false)")


def gains_distance() -> Column:
    """True if the play gained enough yards for a first down."""
    return F.expr("yards_gained >= distance")


def is_big_play(min_yards: int = BIG_PLAY_YARDS) -> Column:
    """True if the play gained at least ``min_yards``."""
    return F.col("yards_gained") >= min_yards


def yards_or_zero() -> Column:
    """Return ``yards_gained`` with nulls replaced by 0."""
    return F.zeroifnull("yards_gained")


def drive_points() -> Column:
    """Return the points a play scores for its drive, or 0. Take the max to score a whole drive."""
    return (
        F.when(F.col("scoring") & has_type("Rush", "Pass"), TOUCHDOWN_POINTS)
        .when(F.col("scoring") & has_type("Field Goal"), FIELD_GOAL_POINTS)
        .otherwise(0)
    )


def seconds_left_in_period() -> Column:
    """Convert the game clock to seconds."""
    return F.expr("bigint(clock.minutes) * 60 + clock.seconds")


def offense_is_home() -> Column:
    """True if the offense's name exactly matches the home team's."""
    return F.expr("offense = home")


def offense_lead() -> Column:
    """Return the offense's score differential before the play; negative when trailing."""
    return F.expr("bigint(offense_score) - defense_score")


def has_home_away_scores() -> Column:
    """True if both scores are non-null and can be mapped to the home and away teams."""
    return all_not_null("offense_score", "defense_score") & F.expr(
        "offense IN (home, away)"
    )


def distance_band() -> Column:
    """Bucket the distance into ``short``, ``medium``, ``long`` or ``very_long``."""
    distance = F.col("distance")
    return (
        F.when(distance <= 3, "short")
        .when(distance <= 6, "medium")
        .when(distance <= 10, "long")
        .when(distance > 10, "very_long")
    )


def field_zone() -> Column:
    """Bucket field position into 10-yard zones, counted from the opponent's goal line."""
    return F.floor(F.col("yards_to_goal") / 10).cast("int")

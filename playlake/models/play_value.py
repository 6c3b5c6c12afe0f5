"""Estimate expected points per situation and predicted points added (PPA) per play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import alias_columns, clip
from playlake.functions.football import FIELD_GOAL_POINTS, TOUCHDOWN_POINTS
from playlake.models import HELD_OUT_SEASON
from playlake.models.linear import aggregate_examples, fit_linear, fit_logistic
from playlake.operators.copies import latest_plays, build_play_sequences
from playlake.schemas import PLAY_KEY
from playlake.sources.lake import materialize_temp_table

_SITUATION_COLUMNS = ("down", "distance", "yards_to_goal")

# Ranges from -1 at the opponent's goal line to 1 at the offense's own goal line.
_SCALED_FIELD_POSITION = "(yards_to_goal - 50) / 50"

_LOG_DISTANCE = "ln(greatest(1, least(distance, 30)) / 10)"
_SITUATION_FEATURES = (
    *(f"pow({_SCALED_FIELD_POSITION}, {power})" for power in (1, 2, 3)),
    "ln(yards_to_goal / 50)",
    _LOG_DISTANCE,
    *(
        f"if(down = {down}, {term}, 0)"
        for down in (2, 3, 4)
        for term in ("1", _SCALED_FIELD_POSITION, _LOG_DISTANCE)
    ),
)


def expected_points(plays: DataFrame, season: int = HELD_OUT_SEASON) -> DataFrame:
    """Return the actual and expected drive points for each play in ``season``.

    The model is a logistic regression on the play's situation, trained on prior seasons and scaled
    to range from 0 to the value of a touchdown.
    """
    examples = materialize_temp_table(_with_drive_points(plays), "drive-points")
    train_df = examples.where(F.col("season") < season)
    aggregated_df = aggregate_examples(
        train_df, _SITUATION_COLUMNS, F.col("drive_points") / TOUCHDOWN_POINTS
    )
    predicted_points = (
        TOUCHDOWN_POINTS
        * fit_logistic(aggregated_df, _SITUATION_FEATURES).probability()
    )
    return examples.where(F.col("season") == season).select(
        *PLAY_KEY,
        *_SITUATION_COLUMNS,
        "drive_points",
        predicted_points.alias("expected_points"),
    )


def _with_drive_points(plays: DataFrame) -> DataFrame:
    """Return plays with a valid situation, labelled with their drive's final ``drive_points``."""
    points = F.col("points")
    drive_points = (
        F.when(F.col("touchdowns") > 0, TOUCHDOWN_POINTS)
        .when(F.col("scores") > 0, FIELD_GOAL_POINTS)
        .otherwise(0)
    )
    return (
        build_play_sequences(
            plays,
            "drive_id",
            "season",
            *_SITUATION_COLUMNS,
            football.drive_points().alias("points"),
            where=F.isnotnull("drive_id"),
            within=["drive_id"],
            order=[],
        )
        .totals(touchdowns=(points == TOUCHDOWN_POINTS).cast("int"), scores=points)
        .rows()
        .where(
            football.has_regular_down()
            & F.isnotnull("distance")
            & football.is_on_field()
        )
        .select(
            *PLAY_KEY, "season", *_SITUATION_COLUMNS, drive_points.alias("drive_points")
        )
    )


def impute_ppa(plays: DataFrame, cutoff_season: int = HELD_OUT_SEASON) -> DataFrame:
    """Predict PPA for each offensive play and use the prediction to impute missing values.

    The source defines PPA as the value of the situation after a play minus the value before it, so
    the model fits separate linear terms for each play outcome.
    """
    # Play outcomes and their conditions; the first match takes precedence.
    outcome_conditions = {
        "turnover": football.is_turnover(),
        "score": F.coalesce("scoring", F.col("yards_gained") >= F.col("yards_to_goal")),
        "unknown": F.isnull("yards_gained"),
        "first_down": football.gains_distance(),
        "downs": F.col("down") == 4,
        "next_down": F.lit(True),
    }
    inputs = {
        "down": clip("down", 1, 4),
        "distance": clip("distance", 1, 40),
        "yards_to_goal": clip("yards_to_goal", 0, 100),
        "gain": clip("yards_gained", -100, 100),
        "ending": F.coalesce(
            *(
                F.when(condition, outcome)
                for outcome, condition in outcome_conditions.items()
            )
        ),
    }
    terms = (
        "1",
        _SCALED_FIELD_POSITION,
        "gain / 10",
        "distance / 10",
        "down - 2",
        "int(down = 1)",
    )
    features = [
        f"if(ending = '{outcome}', {term}, 0)"
        for outcome in outcome_conditions
        for term in terms
    ]

    is_offensive = football.is_scrimmage() & football.has_type(
        *football.OFFENSIVE_TYPES
    )
    examples = latest_plays(
        plays, "season", "ppa", *alias_columns(inputs), where=is_offensive
    )
    examples = materialize_temp_table(examples, "play-facts")
    train_df = examples.where((F.col("season") < cutoff_season) & F.isnotnull("ppa"))
    model = fit_linear(
        aggregate_examples(train_df, list(inputs), clip("ppa", -100, 100)), features
    )
    predictions = examples.withColumn("predicted_ppa", model.value())
    imputed_ppa = F.coalesce("ppa", "predicted_ppa")
    return predictions.select(
        *PLAY_KEY, "season", "ppa", "predicted_ppa", imputed_ppa.alias("filled_ppa")
    )

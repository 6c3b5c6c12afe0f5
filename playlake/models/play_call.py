"""Predict whether an offense will pass or rush from pre-play features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.models import HELD_OUT_SEASON
from playlake.models.linear import (
    WEIGHT_DECIMAL_PLACES,
    aggregate_examples,
    fit_logistic,
    logistic,
)
from playlake.models.win_probability import game_state
from playlake.operators.copies import latest_plays
from playlake.operators.skew import find_crowded, look_up
from playlake.schemas import PLAY_KEY
from playlake.sources.lake import materialize_temp_table

# Shrinks a team's tendency towards the league average, like a prior of about 40 typical plays.
TENDENCY_PENALTY = 10

_SITUATION_COLUMNS = ("down", "distance", "yards_to_goal", "lead", "minutes_left")

_LATE_GAME_WEIGHT = "exp(-minutes_left / 10)"
_FEATURES = (
    *(f"down = {down}" for down in (2, 3, 4)),
    *(f"if(down = {down}, ln(distance / 10), 0)" for down in (1, 2, 3, 4)),
    "(distance - 10) / 10",
    "distance <= 2",
    "down >= 3 AND distance >= 5",
    "tanh(lead / 14)",
    f"tanh(lead / 7) * {_LATE_GAME_WEIGHT}",
    _LATE_GAME_WEIGHT,
    "minutes_left % 30 < 2",
    "(yards_to_goal - 50) / 50",
)


def predict_pass_probabilities(
    plays: DataFrame, season: int = HELD_OUT_SEASON
) -> DataFrame:
    """Predict the pass probability of each rush or pass in ``season``, training on prior seasons.

    A logistic regression gives the league-wide log odds for the situation. A per-offense offset
    adjusts for how much more the team passed than expected; unseen teams get no offset.
    """
    state = game_state()
    is_play_call = (
        football.has_regular_down()
        & F.isnotnull("distance")
        & football.is_rush_or_pass()
    )
    play_calls = latest_plays(
        plays,
        "season",
        "offense",
        (~football.has_type("Rush")).alias("is_pass"),
        *(state[name].alias(name) for name in _SITUATION_COLUMNS),
        where=is_play_call,
    )
    play_calls = materialize_temp_table(play_calls, "calls")
    train_df = play_calls.where(F.col("season") < season)
    league_model = fit_logistic(
        aggregate_examples(train_df, _SITUATION_COLUMNS, F.col("is_pass")), _FEATURES
    )

    # Estimate each team's log-odds offset with one Newton step from the league model.
    league_probability = F.col("chance")
    passes_over_expected = F.sum(F.col("is_pass").cast("int") - league_probability)
    tendency = passes_over_expected / (
        F.sum(league_probability * (1 - league_probability)) + TENDENCY_PENALTY
    )
    tendencies = (
        train_df.withColumn("chance", league_model.probability())
        .groupBy("offense")
        .agg(F.round(tendency, WEIGHT_DECIMAL_PLACES).alias("tendency"))
    )

    holdout_df = play_calls.where(F.col("season") == season)
    holdout_df = look_up(
        holdout_df,
        tendencies,
        ["offense"],
        find_crowded(holdout_df, ["offense"]),
        "left",
    )
    log_odds = league_model.value() + F.zeroifnull("tendency")
    return holdout_df.select(
        *PLAY_KEY, "is_pass", logistic(log_odds).alias("pass_probability")
    )

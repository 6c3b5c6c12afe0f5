"""The offense's chance of winning, from the state of the game before a play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import clip, all_not_null
from playlake.models import HELD_OUT_SEASON
from playlake.models.linear import (
    LinearModel,
    aggregate_examples,
    fit_logistic,
    logistic,
)
from playlake.operators.copies import find_skewed_games, deduplicate_plays
from playlake.operators.games import game_results
from playlake.operators.sequences import OrderedGroups
from playlake.operators.skew import SkewedKeys, look_up
from playlake.schemas import GAME_KEY, PLAY_KEY, WEEK_KEY
from playlake.sources.lake import materialize_temp_table

# The points still to be scored spread like a random walk, so any advantage counts in proportion
# to one over the root of the time left.
_TIME_WEIGHT = "sqrt(60 / (state.minutes_left + 1))"
_TOUCHDOWNS_AHEAD = f"state.lead / {football.TOUCHDOWN_POINTS}"
_ADVANTAGES = {
    "score": _TOUCHDOWNS_AHEAD,
    "possession": "1",
    "field position": "(50 - state.yards_to_goal) / 50",
    "down": "(state.down - 1) / 3",
    "distance": "(state.distance - 10) / 10",
    "timeouts": "state.timeout_edge / 3",
}
_FEATURES = (
    *(f"{advantage} * {_TIME_WEIGHT}" for advantage in _ADVANTAGES.values()),
    _TOUCHDOWNS_AHEAD,
    f"(2 * int(state.at_home) - 1) / {_TIME_WEIGHT}",
)


def game_state() -> Column:
    """The state of the game from the offense's side, limited to a finite number of values."""
    period = F.col("period")
    # Overtime counts as the last minutes, an unknown time as the middle of its period or game.
    in_period = F.coalesce(clip("clock.minutes", 0, 15), F.lit(7))
    minutes_left = F.when(period > 4, 2).when(
        period >= 1, 15 * (4 - period) + in_period
    )
    timeout_edge = clip("offense_timeouts", 0, 3) - clip("defense_timeouts", 0, 3)
    return F.struct(
        clip("bigint(offense_score) - defense_score", -50, 50)
        .cast("int")
        .alias("lead"),
        minutes_left.otherwise(30).alias("minutes_left"),
        clip("down", 1, 4).alias("down"),
        clip("distance", 1, 20).alias("distance"),
        clip("yards_to_goal", 1, 99).alias("yards_to_goal"),
        timeout_edge.alias("timeout_edge"),
        football.offense_is_home().alias("at_home"),
    )


def materialize_game_states(
    plays: DataFrame, *columns: Column | str, also: Column | None = None
) -> tuple[DataFrame, SkewedKeys | None]:
    """Store the newest copy of each play that ``is_rated``, or that meets ``also``, just once.

    Beside ``columns``, a row has its ``state``, whether the ``offense_won`` (null without a winner)
    and the game's ``ending`` for the home side: 1, 0.5 or 0. The crowded games come along, so that
    no later step has to count them again.
    """
    crowded = find_skewed_games(plays)
    rating = (game_state().alias("state"), _has_model_inputs().alias("is_rated"))
    wanted = _has_model_inputs() if also is None else _has_model_inputs() | also
    states = deduplicate_plays(
        plays, [*WEEK_KEY, "home", "away", *rating, *columns], wanted, crowded
    )

    # A row has the score before its play, so no row shows the points of a game's very last play.
    sure_points = F.least(football.drive_points(), F.lit(football.TOUCHDOWN_POINTS - 1))
    after_play = F.col("offense_score").cast("bigint") + sure_points
    reached = {
        f"{side}_reached": F.max(F.when(F.col("offense") == F.col(side), after_play))
        for side in ("home", "away")
    }
    lead = F.greatest("home_points", "home_reached") - F.greatest(
        "away_points", "away_reached"
    )
    results = game_results(plays, **reached).select(
        *GAME_KEY,
        F.expr("winner = home AS home_won"),
        ((F.signum(lead) + 1) / 2).alias("ending"),
    )
    joined = look_up(states, results, GAME_KEY, crowded, "left").drop("home", "away")
    offense_won = F.col("state.at_home") == F.col("home_won")
    return (
        materialize_temp_table(joined.withColumn("offense_won", offense_won), "states"),
        crowded,
    )


def fit_win_model(states: DataFrame) -> LinearModel:
    """Logistic regression on the ``game_states`` of decided games; it scores a column ``state``.

    A game's plays all share one outcome and so tell less than their number suggests; hence the
    strong penalty.
    """
    decided = states.where("is_rated AND offense_won IS NOT NULL")
    return fit_logistic(
        aggregate_examples(decided, ["state"], F.col("offense_won")),
        _FEATURES,
        penalty=100,
    )


def predict_win_probabilities(
    plays: DataFrame, season: int = HELD_OUT_SEASON
) -> DataFrame:
    """For each play of a season: whether the offense won, and its chance as learned before."""
    decided = materialize_game_states(plays)[0].where("offense_won IS NOT NULL")
    model = fit_win_model(decided.where(F.col("season") < season))
    return decided.where(F.col("season") == season).select(
        *PLAY_KEY, "offense_won", model.probability().alias("win_probability")
    )


def game_excitement(plays: DataFrame, model: LinearModel | None = None) -> DataFrame:
    """Per game: how far the home side's chance of winning moved in all, and on which play most.

    A play's swing is the change from the state before it to that before the next, and for the last
    play to the game's result. The ``model`` defaults to one fitted to all these plays.
    """
    order = ["drive_number", "play_number"]
    states, crowded = materialize_game_states(plays, *order)
    model = model or fit_win_model(states)
    home_chance = logistic(F.expr("if(state.at_home, 1, -1)") * model.value())
    chances = states.where(all_not_null(*order)).withColumn("chance", home_chance)
    swing = F.abs(F.coalesce("next_chance", "ending") - F.col("chance"))
    key_play = F.max(F.when(swing.isNotNull(), F.struct(swing, "play_id")))
    return (
        OrderedGroups.of(chances, ["game_id"], [*order, "play_id"], crowded)
        .neighbours("chance", next_chance=1)
        .rows()
        .groupBy("game_id")
        .agg(
            F.count("*").alias("plays"),
            F.zeroifnull(F.sum(swing)).alias("excitement"),
            F.min("chance").alias("lowest_home_chance"),
            F.max("chance").alias("highest_home_chance"),
            F.max(swing).alias("largest_swing"),
            key_play["play_id"].alias("key_play_id"),
        )
    )


def _has_model_inputs() -> Column:
    """The play has the down, distance and score that the model needs."""
    return football.is_scrimmage() & football.has_home_away_scores()

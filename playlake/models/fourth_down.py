"""Fourth-down recommendations: go for it, punt or kick, whichever maximizes win probability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import football, play_text
from playlake.models import win_probability
from playlake.models.linear import (
    LinearModel,
    aggregate_examples,
    fit_logistic,
    logistic,
)
from playlake.operators.situations import fourth_down_choice, is_fourth_down_decision
from playlake.operators.skew import find_crowded, look_up
from playlake.schemas import PLAY_KEY, WEEK_KEY
from playlake.sources import storage

# Ties go to the option listed first.
OPTIONS = ("go", "punt", "field_goal")

# The opponent's starting field position, in yards to goal, after a score and after a touchback.
AFTER_KICKOFF = 75
AFTER_TOUCHBACK = 80

# Long attempts are too rare to estimate kicking range from the data. Assume that half of all
# kicks fall short at this many yards to goal, and nearly all from a few yards further out.
FIELD_GOAL_RANGE = 46
_FIELD_GOAL_RANGE_SCALE = 1.5

# Fallback for when no play description includes a punt distance.
DEFAULT_PUNT_YARDS = 40.0


def recommend_decisions(plays: DataFrame) -> DataFrame:
    """Return each fourth-down decision with every option's win probability and the best option.

    ``wp_given_up`` is the best option's win probability minus that of the actual ``choice``, and
    ``season_wp_given_up`` is its total per team and season. Win probability, conversion and
    field-goal rates, and punt distance are all estimated from ``plays``.
    """
    decisions = storage.checkpoint(_score_options(plays))
    join_keys = ["team", "season"]
    totals = decisions.groupBy(*join_keys).agg(
        F.sum("wp_given_up").alias("season_wp_given_up")
    )
    with_totals = look_up(
        decisions, totals, join_keys, find_crowded(decisions, join_keys)
    )
    return with_totals.select(*decisions.columns, "season_wp_given_up")


def cost_by_team(plays: DataFrame) -> DataFrame:
    """Summarize recommendations followed and expected wins lost, per team and season."""
    went_for_it = F.col("choice") == "go"
    should_go = F.col("advice") == "go"
    return (
        _score_options(plays)
        .groupBy("team", "season")
        .agg(
            F.count("*").alias("fourth_downs"),
            F.count_if(F.col("choice") == F.col("advice")).alias("followed_advice"),
            F.count_if(should_go & ~went_for_it).alias("too_cautious"),
            F.count_if(went_for_it & ~should_go).alias("too_bold"),
            F.sum("wp_given_up").alias("wp_given_up"),
        )
    )


def _score_options(plays: DataFrame) -> DataFrame:
    states = _states_with_decisions(plays)
    decisions, punt_yards = _get_fourth_down_decisions(states)
    p_convert = _fit_conversion_probability(decisions)
    p_fg = _fit_field_goal_probability(decisions)
    win_model = win_probability.fit_win_model(states)
    outcome_wp = F.col("after")
    choice = F.col("choice")
    wp_columns = {
        "wp_go": p_convert * outcome_wp["first_down"]
        + (1 - p_convert) * outcome_wp["stopped"],
        "wp_punt": outcome_wp["punted"],
        "wp_field_goal": p_fg * outcome_wp["kicked"]
        + (1 - p_fg) * outcome_wp["missed"],
    }
    best_wp = F.greatest(*wp_columns)
    advice = F.coalesce(
        *(F.when(F.col(f"wp_{option}") == best_wp, option) for option in OPTIONS)
    )
    chosen_wp = F.coalesce(
        *(F.when(choice == option, F.col(f"wp_{option}")) for option in OPTIONS)
    )
    situation_columns = (
        "team",
        "distance",
        "yards_to_goal",
        "state.lead",
        "state.minutes_left",
    )
    return (
        decisions.withColumn(
            "after",
            _outcome_win_probabilities(_build_outcome_states(punt_yards), win_model),
        )
        .withColumns(wp_columns)
        .select(*PLAY_KEY, *WEEK_KEY, *situation_columns, *wp_columns, choice)
        .withColumns({"advice": advice, "wp_given_up": best_wp - chosen_wp})
    )


def _states_with_decisions(plays: DataFrame) -> DataFrame:
    """Materialize game states, with each fourth down's choice and result in ``decision``."""
    decision = F.struct(
        F.col("offense").alias("team"),
        "distance",
        "yards_to_goal",
        "scoring",
        fourth_down_choice().alias("choice"),
        (football.gains_distance() & ~football.is_turnover()).alias("converted"),
        F.when(
            football.has_type("Punt"), play_text.extract_yards(F.col("play_text"))
        ).alias("punt"),
    )
    is_decision = is_fourth_down_decision() & football.offense_lead().isNotNull()
    decision = F.when(is_decision, decision).alias("decision")
    return win_probability.materialize_game_states(plays, decision, also=is_decision)[0]


def _get_fourth_down_decisions(states: DataFrame) -> tuple[DataFrame, int]:
    """Return fourth downs with their ``state``, ``choice`` and result, plus mean punt yardage."""
    decisions, stats = storage.checkpoint_with_aggregates(
        states.where("decision IS NOT NULL").select(
            *PLAY_KEY, *WEEK_KEY, "state", "decision.*"
        ),
        punt_yards=F.avg(F.when(F.col("punt").between(0, 100), F.col("punt"))),
    )
    return decisions, round(stats["punt_yards"] or DEFAULT_PUNT_YARDS)


def _fit_conversion_probability(decisions: DataFrame) -> Column:
    attempts = decisions.where("choice = 'go' AND converted IS NOT NULL")
    examples = aggregate_examples(attempts, ["distance"], F.col("converted"))
    return fit_logistic(
        examples, ["ln(distance / 3)", "(least(distance, 30) - 3) / 10"]
    ).probability()


def _fit_field_goal_probability(decisions: DataFrame) -> Column:
    kicks = decisions.where("choice = 'field_goal' AND scoring IS NOT NULL")
    examples = aggregate_examples(kicks, ["yards_to_goal"], F.col("scoring"))
    p_in_range = logistic(
        (FIELD_GOAL_RANGE - F.col("yards_to_goal")) / _FIELD_GOAL_RANGE_SCALE
    )
    return (
        p_in_range * fit_logistic(examples, ["(yards_to_goal - 20) / 10"]).probability()
    )


def _build_outcome_states(punt_yards: int) -> dict[str, str]:
    """Map each fourth-down outcome to a SQL expression for the resulting game state."""
    touchdown = _next_series_state_sql(
        AFTER_KICKOFF, ball_lost=True, points=football.TOUCHDOWN_POINTS
    )
    new_series = _next_series_state_sql("yards_to_goal - distance", ball_lost=False)
    turnover_spot = "100 - yards_to_goal"
    punt_spot = f"if(yards_to_goal > {punt_yards}, {turnover_spot} + {punt_yards}, {AFTER_TOUCHBACK})"
    return {
        "first_down": f"if(distance >= yards_to_goal, {touchdown}, {new_series})",
        "stopped": _next_series_state_sql(turnover_spot, ball_lost=True),
        "punted": _next_series_state_sql(punt_spot, ball_lost=True),
        "kicked": _next_series_state_sql(
            AFTER_KICKOFF, ball_lost=True, points=football.FIELD_GOAL_POINTS
        ),
        "missed": _next_series_state_sql(
            f"least({turnover_spot}, {AFTER_TOUCHBACK})", ball_lost=True
        ),
    }


def _next_series_state_sql(
    yards_to_goal: str | int, ball_lost: bool, points: int = 0
) -> str:
    """Build SQL for the next offense's first-down state; ``side`` is -1 if possession changed."""
    side = -1 if ball_lost else 1
    return f"""struct(
        {side} * (state.lead + {points}) AS lead,
        state.minutes_left AS minutes_left,
        1 AS down,
        least(10, {yards_to_goal}) AS distance,
        {yards_to_goal} AS yards_to_goal,
        {side} * state.timeout_edge AS timeout_edge,
        state.at_home <> {ball_lost} AS at_home,
        {side} AS side)"""


def _outcome_win_probabilities(
    outcomes: dict[str, str], win_model: LinearModel
) -> Column:
    """Build a map column from each outcome to the deciding team's resulting win probability."""
    states = ", ".join(f"'{outcome}', {state}" for outcome, state in outcomes.items())
    score_lambda = f"(outcome, state) -> state.side * ({win_model.formula})"
    log_odds = F.expr(f"transform_values(map({states}), {score_lambda})")
    return F.transform_values(log_odds, lambda _outcome, value: logistic(value))

"""Queries that train models and return predictions for plays, games and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.models import (
    forecast,
    fourth_down,
    play_call,
    play_type,
    play_value,
    styles,
    third_down,
    win_probability,
)
from playlake.sources.tables import read_plays


def impute_missing_ppa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing predicted points added (PPA) with a model trained on play features.

    Some games have no PPA values and would otherwise be excluded from every PPA average.
    """
    return play_value.impute_ppa(read_plays(spark, data_dir))


def expected_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected drive points at each play of the held-out season.

    Trained on down, distance and field position from earlier seasons. Expresses any gain or loss
    in points.
    """
    return play_value.expected_points(read_plays(spark, data_dir))


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the offense's win probability before each play of the held-out season.

    Trained on score, clock, timeouts and situation from earlier seasons. ``offense_won`` is the
    actual outcome.
    """
    return win_probability.predict_win_probabilities(read_plays(spark, data_dir))


def game_excitement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's total win probability swing and the play with the largest swing.

    ``excitement`` sums all swings and ranks games for highlights better than the final margin.
    """
    return win_probability.game_excitement(read_plays(spark, data_dir))


def play_call_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pass probability before each play of the held-out season.

    Intended for scouting, so it uses only features available to the defense before the snap.
    """
    return play_call.predict_pass_probabilities(read_plays(spark, data_dir))


def play_type_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict play types from descriptions for unreliably labeled or later-season plays.

    Plays with a ``RUSH`` or missing type are excluded from type-based analyses until corrected.
    """
    return play_type.predict_types(read_plays(spark, data_dir))


def third_down_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's third-down conversions with those expected given the distance to go.

    A low rate may only reflect long third downs; conversions over expected adjusts for that.
    """
    return third_down.compute_conversions_over_expected(read_plays(spark, data_dir))


def similar_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar offenses from other teams for each team-season.

    Similarity uses pass rate, mean gain, big plays and no-gain plays. Useful for choosing games to
    study before facing an unfamiliar opponent.
    """
    return styles.similar_team_seasons(read_plays(spark, data_dir))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team-seasons into four offensive styles.

    Uses the features of ``similar_team_seasons``. Clusters are numbered by ascending pass rate.
    """
    return styles.cluster_offense_styles(read_plays(spark, data_dir))


def game_margin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each game's margin in the held-out season using only earlier weeks.

    ``margin`` is the home team's actual margin, included for backtesting.
    """
    return forecast.forecast_margins(read_plays(spark, data_dir))


def fourth_down_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best option on each fourth down and the win probability lost by the actual call.

    One row per decision, with win probabilities for going for it, punting and kicking.
    """
    return fourth_down.recommend_decisions(read_plays(spark, data_dir))


def fourth_down_cost_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's overly conservative or aggressive fourth-down calls and their cost.

    Aggregates ``fourth_down_advice`` by season; ``wp_given_up`` is measured in wins.
    """
    return fourth_down.cost_by_team(read_plays(spark, data_dir))

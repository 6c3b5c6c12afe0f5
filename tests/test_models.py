"""Tests for model accuracy on a held-out season, data leakage and edge cases."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.frames import create_small_df
from playlake.models import (
    HELD_OUT_SEASON,
    forecast,
    fourth_down,
    linear,
    play_call,
    play_type,
    play_value,
    styles,
    third_down,
    win_probability,
)
from playlake.sources.tables import read_plays
from tests.helpers import (
    query_rows,
    assert_same_rows,
    make_df,
    make_game,
    make_play,
    to_tuples,
)


@pytest.fixture
def plays(spark, medium_dir):
    return read_plays(spark, medium_dir)


@pytest.fixture
def odd_plays(spark, odd_dir):
    return read_plays(spark, odd_dir)


def mean_squared_error(errors):
    return np.mean(np.square(errors))


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def update_where(df, condition, **updates):
    """Set the given column values on rows that match a SQL condition."""
    return df.withColumns(
        {
            name: F.when(F.expr(condition), value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def test_regressions_recover_known_weights(spark):
    def make_training_df(inverse_link):
        rows = [(x, float(inverse_link(0.5 - 0.25 * x)), 10**9) for x in range(-5, 6)]
        return create_small_df(
            spark, rows, {"x": "int", "label": "double", "weight": "bigint"}
        )

    for model in (
        linear.fit_linear(make_training_df(float), ["x / 2"]),
        linear.fit_logistic(
            make_training_df(lambda logit: 1 / (1 + np.exp(-logit))), ["x / 2"]
        ),
    ):
        assert (model.intercept, model.weights["x / 2"]) == pytest.approx(
            (0.5, -0.5), abs=1e-4
        )


def test_imputed_ppa_beats_mean_baseline(plays):
    predictions = play_value.impute_ppa(plays).toPandas()
    labeled = predictions.dropna(subset="ppa")
    is_held_out = labeled.season == HELD_OUT_SEASON
    held_out = labeled[is_held_out]
    training = labeled[~is_held_out]
    baseline = mean_squared_error(held_out.ppa - training.ppa.mean())
    assert (
        mean_squared_error(held_out.ppa - held_out.predicted_ppa) <= 0.6**2 * baseline
    )
    assert np.isfinite(predictions.predicted_ppa).all()
    assert predictions.filled_ppa.equals(
        predictions.ppa.fillna(predictions.predicted_ppa)
    )


def test_held_out_ppa_does_not_leak_into_predictions(odd_plays):
    perturbed_df = update_where(odd_plays, f"season = {HELD_OUT_SEASON}", ppa=50.0)
    original_rows, perturbed_rows = (
        to_tuples(play_value.impute_ppa(df).drop("ppa", "filled_ppa"))
        for df in (odd_plays, perturbed_df)
    )
    assert np.isfinite([row[-1] for row in original_rows]).all()
    assert_same_rows(original_rows, perturbed_rows)


def test_expected_points_beat_constant_baseline(plays):
    predictions = play_value.expected_points(plays).toPandas()
    assert mean_squared_error(
        predictions.drive_points - predictions.expected_points
    ) <= 0.9 * np.var(predictions.drive_points)
    assert predictions.expected_points.between(0, 7).all()
    assert (
        predictions.groupby(["down", "distance", "yards_to_goal"])
        .expected_points.nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize("rows_per_task", [10_000, 8])
def test_drive_points_use_all_plays_in_drive(odd_plays, odd_dir, crowd, rows_per_task):
    crowd(rows_per_task)
    expected_sql = f"""
        SELECT game_id, play_id, max(CASE
            WHEN scoring AND play_type IN ('Rush', 'Pass') THEN 7
            WHEN scoring AND play_type = 'Field Goal' THEN 3
            ELSE 0 END) OVER (PARTITION BY game_id, drive_id)
        FROM latest_plays
        WHERE drive_id IS NOT NULL
        QUALIFY season = {HELD_OUT_SEASON} AND down BETWEEN 1 AND 4 AND distance IS NOT NULL
            AND yards_to_goal BETWEEN 1 AND 99"""
    actual = play_value.expected_points(odd_plays).select(
        "game_id", "play_id", "drive_points"
    )
    assert_same_rows(to_tuples(actual), query_rows(odd_dir, expected_sql))


def test_win_probability_is_accurate(plays):
    predictions = win_probability.predict_win_probabilities(plays).toPandas()
    assert predictions.game_id.nunique() >= 100
    assert (
        mean_squared_error(predictions.offense_won - predictions.win_probability)
        <= 0.21
    )


def test_win_probability_covers_every_play_of_decided_games(odd_plays, odd_dir, crowd):
    crowd(60)
    expected_sql = f"""
        SELECT game_id, play_id, (offense = home) = (home_points > away_points)
        FROM latest_plays JOIN game_scores USING (game_id, season, week, home, away)
        WHERE season = {HELD_OUT_SEASON} AND home_points <> away_points AND offense IN (home, away)
            AND COLUMNS(['down', 'distance', 'offense_score', 'defense_score']) IS NOT NULL"""
    actual = to_tuples(win_probability.predict_win_probabilities(odd_plays))
    assert all(0 < row[-1] < 1 for row in actual)
    assert_same_rows([row[:-1] for row in actual], query_rows(odd_dir, expected_sql))


@pytest.mark.parametrize("rows_per_task", [10_000, 2])
def test_excitement_sums_win_probability_swings(spark, crowd, rows_per_task):
    crowd(rows_per_task)
    # Each point of lead triples the odds, so the home win probability is 1/2, 3/4, 1/10, 1/4, then 0.
    model = linear.LinearModel(0.0, {"state.lead": float(np.log(3))})
    rows = [
        make_play(play_number=1),
        make_play(play_number=2, offense_score=1, play_id="turning point"),
        make_play(play_number=3, offense="B", offense_score=3, defense_score=1),
        make_play(play_number=4, offense_score=None),
        make_play(drive_number=2, offense_score=2, defense_score=3),
        make_play(game_id=2),
        make_play(
            game_id=2,
            play_number=2,
            defense_score=1,
            scoring=True,
            play_id="at the gun",
        ),
    ]
    actual = win_probability.game_excitement(make_df(spark, "plays", rows * 2), model)
    expected = [
        (1, 4, 1.3, 0.1, 0.75, 0.65, "turning point"),
        (2, 2, 1.0, 0.25, 0.5, 0.75, "at the gun"),
    ]
    assert_same_rows(to_tuples(actual), expected)


def test_pass_probability_beats_constant_baseline(plays):
    predictions = play_call.predict_pass_probabilities(plays).toPandas()
    baseline = log_loss(predictions.is_pass, predictions.is_pass.mean())
    assert (
        log_loss(predictions.is_pass, predictions.pass_probability) <= 0.97 * baseline
    )


def test_predictions_do_not_depend_on_partitioning(spark, plays):
    expected = to_tuples(play_call.predict_pass_probabilities(plays))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(to_tuples(play_call.predict_pass_probabilities(plays)), expected)


def test_play_outcome_does_not_leak_into_pass_probability(odd_plays):
    perturbed_df = update_where(
        odd_plays, "true", play_text="", yards_gained=0, ppa=0.0
    )
    original_rows, perturbed_rows = (
        to_tuples(play_call.predict_pass_probabilities(df))
        for df in (odd_plays, perturbed_df)
    )
    assert all(0 < row[-1] < 1 for row in original_rows)
    assert_same_rows(original_rows, perturbed_rows)


@pytest.mark.parametrize("seen", [[], ["Rush"], ["Pass"]])
def test_pass_probability_is_strictly_between_zero_and_one(spark, seen):
    play_with_nulls = make_play(
        season=HELD_OUT_SEASON, offense=None, clock=None, yards_to_goal=None
    )
    plays_df = make_df(
        spark,
        "plays",
        [play_with_nulls, *(make_play(play_type=type_name) for type_name in seen)],
    )
    assert (
        0 < play_call.predict_pass_probabilities(plays_df).first().pass_probability < 1
    )


def test_play_types_are_predicted_from_text(plays):
    predictions = play_type.predict_types(plays).toPandas()
    standard_plays = predictions[predictions.play_type.isin(play_type.STANDARD_TYPES)]
    assert (standard_plays.play_type == standard_plays.predicted_type).mean() >= 0.95
    assert (standard_plays.season == HELD_OUT_SEASON).all()


def test_any_text_is_classified_as_a_standard_type(spark):
    labeled = [
        make_play(play_text="Al Ash carries"),
        make_play(play_text="Al Ash punts", play_type="Punt"),
    ]
    texts = {"late": "Zed " * 3000 + "punts", "empty": "", "unseen": "🏈 żółć"}
    unlabeled = [
        make_play(play_id=play_id, play_text=text, play_type=None)
        for play_id, text in texts.items()
    ]
    predictions = play_type.predict_types(make_df(spark, "plays", labeled + unlabeled))
    predicted_types = dict(to_tuples(predictions.select("play_id", "predicted_type")))
    assert predicted_types["late"] == "Punt"
    assert predicted_types.keys() == texts.keys() and set(predicted_types.values()) <= {
        "Rush",
        "Punt",
    }


def test_expected_conversions_match_maximum_likelihood_fit(spark):
    # With only two distances, the maximum likelihood fit matches both observed conversion rates.
    gains_by_group = {
        ("A", 1): [1, 1, 0],
        ("B", 1): [5],
        ("A", 9): [0],
        ("B", 9): [9, 0, 0, 3, None],
    }
    rows = [
        make_play(down=3, offense=team, distance=distance, yards_gained=gain)
        for (team, distance), gains in gains_by_group.items()
        for gain in gains
    ]
    actual = to_tuples(
        third_down.compute_conversions_over_expected(make_df(spark, "plays", rows))
    )
    assert_same_rows(
        actual, [("A", 2024, 4, 2, 3 * 0.75 + 0.2), ("B", 2024, 5, 2, 0.75 + 4 * 0.2)]
    )


@pytest.mark.parametrize(
    "conversions", [[0, 0, 0], [4, 4, 4], [4, 4, 0], [4, 2, 0], [0, 1, 4]]
)
def test_logistic_fit_returns_none_for_separable_data(conversions):
    distances = np.array([1.0, 5, 9])
    attempts = np.full(3, 4.0)
    assert (
        third_down.fit_logistic_curve(distances, attempts, np.array(conversions))
        is None
    )


def test_style_clusters_are_compact_and_deterministic(plays):
    join_keys = ["team", "season"]
    feature_cols = list(styles.STANDARDIZED_FEATURES)
    clusters_df = styles.cluster_offense_styles(plays)
    profiles = clusters_df.join(
        styles.build_offense_profiles(plays).select(*join_keys, *feature_cols),
        join_keys,
    ).toPandas()
    residuals = profiles[feature_cols] - profiles.groupby("style")[
        feature_cols
    ].transform("mean")
    assert set(profiles["style"]) == {0, 1, 2, 3}
    assert mean_squared_error(profiles[feature_cols].to_numpy()) == pytest.approx(1)
    assert mean_squared_error(residuals.to_numpy()) <= 0.55
    assert_same_rows(
        to_tuples(styles.cluster_offense_styles(plays.repartition(5))),
        to_tuples(clusters_df),
    )


def test_forecasts_beat_mean_margin_baseline_across_seasons(plays, medium_dir):
    errors, baseline_errors = [], []
    for season in range(2022, HELD_OUT_SEASON + 1):
        prior_seasons_sql = f"FROM game_scores WHERE season < {season}"
        ((mean_margin,),) = query_rows(
            medium_dir, f"SELECT avg(home_points - away_points) {prior_seasons_sql}"
        )
        predictions = forecast.forecast_margins(plays, season).toPandas()
        assert mean_squared_error(
            predictions.margin - predictions.predicted_margin
        ) <= mean_squared_error(predictions.margin - mean_margin)
        errors.extend(predictions.margin - predictions.predicted_margin)
        baseline_errors.extend(predictions.margin - mean_margin)
    assert mean_squared_error(errors) <= 0.95**2 * mean_squared_error(baseline_errors)


def test_forecasts_beat_mean_margin_baseline_on_large_held_out_season(spark):
    # In this synthetic league, teams mostly play opponents of similar strength, so raw margins are misleading.
    rng = np.random.default_rng(1)
    strengths = np.sort(rng.normal(0, 12, 200))
    rows = []
    for season, week in product(range(2022, HELD_OUT_SEASON + 1), range(1, 12)):
        for pair in np.argsort(np.arange(200) + rng.normal(0, 40, 200)).reshape(-1, 2):
            home, away = rng.permutation(pair)
            margin = round(2 + strengths[home] - strengths[away] + rng.normal(0, 14))
            rows.append(
                make_game(
                    f"T{home}", f"T{away}", 100 + margin, 100, season=season, week=week
                )
            )
    mean_margin = np.mean(
        [row["offense_score"] - 100 for row in rows if row["season"] < HELD_OUT_SEASON]
    )
    predictions = forecast.forecast_margins(make_df(spark, "plays", rows)).toPandas()
    errors = predictions.margin - predictions.predicted_margin
    baseline_errors = predictions.margin - mean_margin
    assert len(predictions) == 1100 and mean_squared_error(
        errors
    ) <= 0.95**2 * mean_squared_error(baseline_errors)


def test_same_week_results_do_not_leak_into_forecast(odd_plays):
    from_week_16 = (
        f"season = {HELD_OUT_SEASON} AND week >= 16 AND offense_score IS NOT NULL"
    )
    perturbed_df = update_where(
        odd_plays, from_week_16, offense_score=70, yards_gained=30
    )
    original_rows, perturbed_rows = (
        to_tuples(forecast.forecast_margins(df).drop("margin"))
        for df in (odd_plays, perturbed_df)
    )
    assert {row[2] for row in original_rows} == {1, 16}
    assert np.isfinite([row[-1] for row in original_rows]).all()
    assert_same_rows(original_rows, perturbed_rows)


def test_fourth_down_recommendations_are_plausible(plays):
    decisions = fourth_down.recommend_decisions(plays).toPandas()
    win_probs = decisions[[f"wp_{option}" for option in fourth_down.OPTIONS]]
    assert win_probs.notna().all(axis=None) and win_probs.stack().between(0, 1).all()
    assert "field_goal" not in set(
        decisions.advice[(decisions.yards_to_goal > 55) & (decisions.lead.abs() < 15)]
    )
    assert ("wp_" + decisions.advice == win_probs.idxmax(axis=1)).all()
    assert (decisions.wp_given_up >= 0).all() and not decisions.wp_given_up[
        decisions.choice == decisions.advice
    ].any()
    totals = decisions.groupby(["team", "season"]).wp_given_up.transform("sum")
    assert np.allclose(decisions.season_wp_given_up, totals)

    def get_most_common_advice(condition):
        return decisions.query(
            f"abs(lead) <= 7 and minutes_left > 15 and {condition}"
        ).advice.mode()[0]

    assert get_most_common_advice("distance == 1 and 35 <= yards_to_goal <= 50") == "go"
    assert get_most_common_advice("distance >= 10 and yards_to_goal >= 70") == "punt"
    assert (
        get_most_common_advice("distance >= 10 and yards_to_goal <= 20") == "field_goal"
    )


def test_fourth_down_win_probabilities_do_not_depend_on_actual_choice(spark):
    type_names = ("Rush", "Punt", "Field Goal")
    rows = [
        make_play(down=4, yards_to_goal=60, play_type=type_name)
        for type_name in type_names
    ]
    decisions = fourth_down.recommend_decisions(make_df(spark, "plays", rows))
    (recommendation,) = set(
        to_tuples(decisions.select("wp_go", "wp_punt", "wp_field_goal", "advice"))
    )
    assert None not in recommendation


def test_cost_by_team_aggregates_decisions(odd_plays):
    expected = []
    for team_season, decisions in (
        fourth_down.recommend_decisions(odd_plays)
        .toPandas()
        .groupby(["team", "season"])
    ):
        mistakes = decisions[decisions.choice != decisions.advice]
        mistake_counts = (sum(mistakes.advice == "go"), sum(mistakes.choice == "go"))
        followed_count = len(decisions) - len(mistakes)
        expected.append(
            (
                *team_season,
                len(decisions),
                followed_count,
                *mistake_counts,
                mistakes.wp_given_up.sum(),
            )
        )
    actual = to_tuples(fourth_down.cost_by_team(odd_plays).orderBy("team", "season"))
    assert_same_rows(actual, expected, ordered=True, tolerance=1e-6)

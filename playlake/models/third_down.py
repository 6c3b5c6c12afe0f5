"""Compare actual third-down conversions with those expected from the distance to go."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import all_not_null, sum_columns
from playlake.functions.football import gains_distance
from playlake.operators.copies import latest_plays
from playlake.sources import storage

_NEWTON_STEPS = 200


def compute_conversions_over_expected(plays: DataFrame) -> DataFrame:
    """Compute third-down attempts, conversions and expected conversions per offense and season.

    Expected conversions come from a league-wide logistic regression on distance. They are null if
    there is no unique maximum likelihood estimate.
    """
    is_attempt = (F.col("down") == 3) & F.col("distance").between(1, 99)
    counts_by_distance = storage.checkpoint(
        latest_plays(
            plays,
            F.col("offense").alias("team"),
            "season",
            "distance",
            gains_distance().alias("converted"),
            where=is_attempt & all_not_null("offense", "yards_gained"),
        )
        .groupBy("team", "season", "distance")
        .agg(
            F.count("*").alias("attempts"), F.count_if("converted").alias("conversions")
        )
    )
    sum_exprs = sum_columns("attempts", "conversions")
    # Per-distance totals are sufficient statistics, so at most 99 rows are collected.
    league_totals = sorted(
        counts_by_distance.groupBy("distance").agg(*sum_exprs).collect()
    )
    coefficients = fit_logistic_curve(
        *np.array(league_totals, dtype=float).reshape(-1, 3).T
    )
    if coefficients is None:
        probability = F.lit(None).cast("double")
    else:
        intercept, slope = coefficients
        probability = 1 / (1 + F.exp(-(intercept + slope * F.col("distance"))))
    expected_conversions = F.sum(F.col("attempts") * probability).alias(
        "expected_conversions"
    )
    return counts_by_distance.groupBy("team", "season").agg(
        *sum_exprs, expected_conversions
    )


def fit_logistic_curve(
    distance: np.ndarray, attempts: np.ndarray, conversions: np.ndarray
) -> tuple[float, float] | None:
    """Fit the maximum likelihood intercept and slope using Newton's method with step halving.

    Return None if distance separates conversions from failures completely or quasi-completely,
    because no unique finite maximum exists in that case (Albert and Anderson, 1984).
    """
    made = distance[conversions > 0]
    missed = distance[conversions < attempts]
    if (
        not len(made)
        or not len(missed)
        or made.max() <= missed.min()
        or missed.max() <= made.min()
    ):
        return None
    design_matrix = np.column_stack([np.ones_like(distance), distance])

    def log_likelihood(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return conversions @ log_odds - attempts @ np.logaddexp(0, log_odds)

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        fisher_information = design_matrix.T @ (
            design_matrix * (attempts * probability * (1 - probability))[:, None]
        )
        step = np.linalg.solve(
            fisher_information, design_matrix.T @ (conversions - attempts * probability)
        )
        while log_likelihood(weights + step) < log_likelihood(weights) * (1 + 1e-12):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-12:
            break
    return float(weights[0]), float(weights[1])

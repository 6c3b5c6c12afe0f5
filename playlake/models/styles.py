"""Similarity search and clustering of team-seasons by offensive style."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import all_not_null, fraction_where
from playlake.operators.copies import latest_plays
from playlake.operators.neighbours import find_nearest_neighbours
from playlake.operators.skew import get_partition_count
from playlake.sources import storage

MIN_PLAYS = 50
KMEANS_RESTARTS = 4

STYLE_FEATURES = ("pass_share", "avg_yards", "big_play_share", "no_gain_share")
STANDARDIZED_FEATURES = tuple(f"{feature}_z" for feature in STYLE_FEATURES)


def build_offense_profiles(plays: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Compute ``STYLE_FEATURES`` and z-scores per team-season with enough rushes and passes."""
    profiles = (
        latest_plays(
            plays,
            F.col("offense").alias("team"),
            "season",
            football.has_type("Pass").alias("is_pass"),
            "yards_gained",
            where=all_not_null("offense", "yards_gained")
            & football.has_type("Rush", "Pass"),
        )
        .groupBy("team", "season")
        .agg(
            F.count("*").alias("plays"),
            fraction_where(F.col("is_pass")).alias("pass_share"),
            F.avg("yards_gained").alias("avg_yards"),
            fraction_where(football.is_big_play()).alias("big_play_share"),
            fraction_where(F.col("yards_gained") <= 0).alias("no_gain_share"),
        )
        .where(F.col("plays") >= min_plays)
    )

    def compute_mean_and_stddev(feature: str) -> Column:
        return F.when(
            F.min(feature) < F.max(feature),
            F.array(F.avg(feature), F.stddev_pop(feature)),
        )

    profiles, feature_stats = storage.checkpoint_with_aggregates(
        profiles,
        **{feature: compute_mean_and_stddev(feature) for feature in STYLE_FEATURES},
    )

    def standardize(feature: str) -> Column:
        if feature_stats[feature] is None:
            return F.lit(0.0)
        mean, stddev = feature_stats[feature]
        return (F.col(feature) - mean) / stddev

    return profiles.withColumns(
        dict(zip(STANDARDIZED_FEATURES, map(standardize, STYLE_FEATURES), strict=True))
    )


def similar_team_seasons(plays: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each team-season's most similar offenses among other teams, across all seasons."""
    return find_nearest_neighbours(
        build_offense_profiles(plays),
        STANDARDIZED_FEATURES,
        "team",
        "season",
        num_neighbours,
    )


def cluster_offense_styles(plays: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each team-season a ``style`` using the best of several k-means restarts.

    Style 0 has the lowest pass share.
    """
    profiles = build_offense_profiles(plays)
    output_columns = ["team", "season", "pass_share", "avg_yards"]
    profile_count = profiles.count()
    if not profile_count:
        return profiles.select(*output_columns, F.lit(0).alias("style"))
    # K-means initialization depends on row position, so partition and sort deterministically.
    features = array_to_vector(
        F.array(*(F.round(feature, 6) for feature in STANDARDIZED_FEATURES))
    )
    features_df = storage.checkpoint(
        profiles.select(*output_columns, features.alias("features"))
        .repartition(
            get_partition_count(plays.sparkSession, profile_count), "team", "season"
        )
        .sortWithinPartitions("team", "season")
    )
    models = (
        KMeans(k=num_clusters, seed=seed, tol=0.01).fit(features_df)
        for seed in range(KMEANS_RESTARTS)
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / profile_count, 6)
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    style_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *output_columns, style_ids[F.col("prediction")].alias("style")
    )

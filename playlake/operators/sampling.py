"""Deterministic sampling and bootstrap resampling of games.

Randomness is derived from hashes of keys and a seed, never from row position, so results do not
depend on input order, the number of executors or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import all_not_null
from playlake.functions.football import is_scrimmage
from playlake.operators.copies import latest_plays
from playlake.operators.sequences import OrderedGroups
from playlake.operators.skew import (
    broadcast_if_small,
    find_crowded,
    get_partition_count,
)
from playlake.schemas import to_ddl
from playlake.sources import storage

SEED = 2021
RESAMPLES = 2000

# A task resamples at most this many games of one team-season at a time.
GAMES_PER_BLOCK = 500

_RESAMPLE_SCHEMA = {
    "team": "string",
    "season": "int",
    "games": "bigint",
    "observed": "double",
    "bounds": "array<double>",
    "resampled": "array<double>",
}


def sample_games(plays: DataFrame, one_in: int = 10, seed: int = SEED) -> DataFrame:
    """Uniformly sample exactly one in ``one_in`` games (rounded up), stratified by season."""
    games = storage.checkpoint(
        plays.where(F.isnotnull("game_id"))
        .groupBy("season", "game_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("lot", _sampling_hash(seed))
    )
    return (
        OrderedGroups.of(
            games, ["season"], ["lot", "game_id"], find_crowded(games, ["season"])
        )
        .running(drawn=F.lit(1))
        .totals(season_games=F.lit(1))
        .rows()
        .where((F.col("drawn") - 1) * one_in < F.col("season_games"))
        .select("season", "game_id", "row_count", "season_games")
    )


def filter_to_sampled_games(
    plays: DataFrame, sampled_games: DataFrame, seed: int = SEED
) -> DataFrame:
    """Filter ``plays`` to the games that ``sample_games`` selected with the same input and seed.

    Sampled games have the lowest hashes in their season, so rows are filtered against a per-season
    cutoff during the scan. Joining to the games would shuffle all rows to keep only a few.
    """
    sort_key = F.struct(_sampling_hash(seed), "game_id")
    cutoffs = sampled_games.groupBy("season").agg(F.max(sort_key).alias("last_drawn"))
    return (
        plays.where(F.isnotnull("game_id"))
        .join(broadcast_if_small(cutoffs), "season")
        .where(sort_key <= F.col("last_drawn"))
        .select(*plays.columns)
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "season", "game_id")


def compute_bootstrap_intervals(
    plays: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = RESAMPLES,
    games_per_block: int = GAMES_PER_BLOCK,
    seed: int = SEED,
) -> DataFrame:
    """Compute mean per-game yards per play by team-season, with a percentile bootstrap interval.

    Each resample draws n games with replacement from all n games of a team-season. Games are split
    into blocks across tasks, and one multinomial sample per resample allocates the draws to the
    blocks, so the block size does not affect the distribution.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    ranks = np.quantile(
        np.arange(num_resamples), quantiles, method="inverted_cdf"
    ).tolist()
    blocks = _build_game_blocks(plays, games_per_block, seed)
    block_results = storage.checkpoint(
        _resample(blocks, games_per_block, num_resamples, ranks)
    )
    sorted_means = F.sort_array(F.collect_list("mean"))
    group_keys = ["team", "season", "games"]
    multi_block_intervals = (
        block_results.select("*", F.posexplode("resampled").alias("resample", "mean"))
        .groupBy(*group_keys, "resample")
        .agg(_exact_sum("observed"), _exact_sum("mean"))
        .groupBy(*group_keys, "observed")
        .agg(F.array(*(sorted_means[rank] for rank in ranks)).alias("bounds"))
    )
    return (
        block_results.where(F.isnotnull("bounds"))
        .drop("resampled")
        .unionByName(multi_block_intervals)
        .select(
            *group_keys,
            F.col("observed").alias("avg_ypp"),
            F.col("bounds")[0].alias("ypp_low"),
            F.col("bounds")[1].alias("ypp_high"),
        )
    )


def _build_game_blocks(plays: DataFrame, games_per_block: int, seed: int) -> DataFrame:
    """Collect per-game yards per play into numbered blocks, with one seed per team-season."""
    group_keys = ["team", "season"]
    games, metrics = storage.checkpoint_with_aggregates(
        latest_plays(
            plays,
            F.col("offense").alias("team"),
            "season",
            "yards_gained",
            where=is_scrimmage() & all_not_null("offense", "yards_gained"),
        )
        .groupBy(*group_keys, "game_id")
        .agg(F.avg("yards_gained").alias("value")),
        games=F.count("*"),
    )
    # AQE would size partitions by their small byte size and ignore the cost of resampling.
    spark = plays.sparkSession
    num_partitions = max(
        get_partition_count(spark, metrics["games"]),
        spark.sparkContext.defaultParallelism,
    )
    return (
        OrderedGroups.of(
            games, group_keys, ["game_id"], find_crowded(games, group_keys)
        )
        .running(place=F.lit(1))
        .totals(games=F.lit(1))
        .rows()
        .withColumn("block", F.floor((F.col("place") - 1) / games_per_block))
        .repartition(num_partitions, *group_keys, "block")
        .groupBy(*group_keys, "games", "block")
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .withColumn("seed", F.xxhash64(F.lit(seed), *group_keys))
    )


def _exact_sum(column: str) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(F.col(column).cast("decimal(28, 18)")).cast("double").alias(column)


def _resample(
    blocks: DataFrame, block_size: int, num_resamples: int, ranks: list[int]
) -> DataFrame:
    """Compute each block's contribution to its team-season's ``observed`` and ``resampled`` means.

    A block that covers a whole team-season returns interval ``bounds`` instead of ``resampled``.
    """

    def allocate_draws(block_id: int, num_games: int, seed: int) -> np.ndarray:
        """Return a block's draw count per resample, bisecting blocks identically in every task."""
        draw_counts = np.full(num_resamples, num_games)
        low = 0
        high = -(-num_games // block_size)
        while high - low > 1:
            middle = (low + high) // 2
            left_fraction = (middle - low) / (min(high, num_games / block_size) - low)
            left_counts = np.random.default_rng([seed, low, high]).binomial(
                draw_counts, left_fraction
            )
            if block_id < middle:
                draw_counts, high = left_counts, middle
            else:
                draw_counts = draw_counts - left_counts
                low = middle
        return draw_counts

    def resample_block(
        values: np.ndarray, block_id: int, num_games: int, seed: int
    ) -> tuple:
        seed %= 2**64
        resample_ids = np.repeat(
            np.arange(num_resamples), allocate_draws(block_id, num_games, seed)
        )
        samples = np.random.default_rng([seed, block_id]).choice(
            values, len(resample_ids)
        )
        observed = values.sum() / num_games
        resampled = np.bincount(resample_ids, samples, num_resamples) / num_games
        if len(values) == num_games:
            return observed, np.sort(resampled)[ranks], None
        return observed, None, resampled

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block_args = (batch[name].tolist() for name in ("block", "games", "seed"))
            result_rows = map(resample_block, batch["values"], *block_args)
            results = pd.DataFrame(
                result_rows, batch.index, ["observed", "bounds", "resampled"]
            )
            yield batch[["team", "season", "games"]].join(results)

    return blocks.mapInPandas(resample_batches, to_ddl(_RESAMPLE_SCHEMA))

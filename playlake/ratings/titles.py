"""Conference title probabilities from Monte Carlo simulation of each season's remaining games.

Each conference is hash-partitioned into blocks of teams. A matchup's random seed is derived from
its two teams, so both sample the same outcomes even in different tasks. Blocks exchange only the
maximum win count of each simulation and the number of teams tied at that count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.games import explode_game_sides
from playlake.operators.skew import find_crowded, look_up
from playlake.ratings import elo
from playlake.sources import storage

DEFAULT_CUTOFF_WEEK = 8
SEED = 2021

# The standard error of an estimated probability is at most 1 / (2 * sqrt(SIMULATIONS)).
SIMULATIONS = 10_000

TEAMS_PER_BLOCK = 500

_BLOCK_KEY = ["season", "conference", "block"]
_LEADERS_SCHEMA = (
    "season int, conference string, block bigint, wins binary, teams binary"
)


def simulate_title_odds(
    games: DataFrame,
    teams: DataFrame,
    through_week: int = DEFAULT_CUTOFF_WEEK,
    teams_per_block: int = TEAMS_PER_BLOCK,
) -> DataFrame:
    """Estimate each conference team's expected wins and title probability, by season.

    Uses actual results up to ``through_week`` and simulates later games from the Elo ratings at
    that cutoff. The team with the most conference wins takes the title; tied teams split it evenly.
    """
    games = storage.checkpoint(games)
    team_key = ["season", "team"]
    matchups = storage.checkpoint(_build_matchups(games, teams, through_week))
    standings = matchups.groupBy(*team_key, "conference").agg(
        F.sum("wins").alias("wins_so_far"),
        F.sum("games_left").alias("games_left"),
        F.expr("sum(wins + games_left * chance) AS expected_wins"),
    )
    conf_key = ["season", "conference"]
    block_counts = standings.groupBy(*conf_key).agg(
        F.ceil(F.count("*") / teams_per_block).alias("blocks")
    )
    team_pair = (F.least("team", "opponent"), F.greatest("team", "opponent"))
    bucketed = look_up(
        matchups, block_counts, conf_key, find_crowded(matchups, conf_key)
    ).withColumns(
        {
            "block": F.pmod(F.xxhash64("team"), "blocks"),
            "seed": F.shiftrightunsigned(
                F.xxhash64(F.lit(SEED), "season", *team_pair), 1
            ),
        }
    )
    return standings.join(
        _simulate_title_shares(storage.checkpoint(bucketed)), team_key
    )


def _build_matchups(games: DataFrame, teams: DataFrame, through_week: int) -> DataFrame:
    """Build one row per season, conference team and opponent.

    Each row has the ``wins`` up to the cutoff, ``games_left`` and the win probability ``chance``.
    """
    is_after_cutoff = F.col("week") > through_week
    ratings = storage.checkpoint(
        elo.compute_weekly_elo(games)
        .groupBy("season", "team")
        .agg(
            F.min_by("rating_before", F.when(is_after_cutoff, F.col("week"))).alias(
                "rating"
            )
        )
        .join(teams.select("team", "conference"), "team", "left")
    )
    matchups = storage.checkpoint(
        explode_game_sides(games)
        .groupBy("season", "team", "opponent")
        .agg(
            F.count_if(F.col("won") & ~is_after_cutoff).alias("wins"),
            F.count_if(is_after_cutoff).alias("games_left"),
        )
    )
    team_key = ["season", "team"]
    opponent_key = ["season", "opponent"]
    opponents = ratings.selectExpr(
        "season", "team AS opponent", "(rating, conference) AS theirs"
    )
    rated_matchups = look_up(
        matchups, ratings, team_key, find_crowded(matchups, team_key)
    )
    return (
        look_up(
            rated_matchups,
            opponents,
            opponent_key,
            find_crowded(matchups, opponent_key),
        )
        .where("conference IS NOT NULL")
        .selectExpr(
            *matchups.columns,
            "conference",
            "conference <=> theirs.conference AS in_conference",
            f"zeroifnull(1 / (1 + pow(10, (theirs.rating - rating) / {elo.SCALE}))) AS chance",
        )
    )


def _simulate_title_shares(matchups: DataFrame) -> DataFrame:
    """Simulate twice with the same seeds: first to find the leaders, then to compute shares."""
    simulate = _make_simulator()

    def find_block_leaders(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        wins = simulate(block).to_numpy()
        max_wins = wins.max(axis=1)
        num_tied = (wins == max_wins[:, None]).sum(axis=1)
        return pd.DataFrame([(*key, max_wins.tobytes(), num_tied.tobytes())])

    def merge_block_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for conf_key, conf_rows in groupby(rows, lambda row: row[:2]):
            max_wins, num_tied, block_ids = 0, 0, []
            for row in conf_rows:
                block_max, block_tied = (
                    np.frombuffer(counts, np.int64) for counts in row[-2:]
                )
                num_tied = num_tied * (max_wins >= block_max) + block_tied * (
                    block_max >= max_wins
                )
                max_wins = np.maximum(max_wins, block_max)
                block_ids.append(row.block)
            for block_id in block_ids:
                yield pd.DataFrame(
                    [(*conf_key, block_id, max_wins.tobytes(), num_tied.tobytes())]
                )

    def compute_shares(block: pd.DataFrame, leaders: pd.DataFrame) -> pd.DataFrame:
        max_wins, num_tied = (
            np.frombuffer(counts, np.int64) for counts in leaders.iloc[0, -2:]
        )
        title_shares = simulate(block).eq(max_wins, axis=0).div(num_tied, axis=0).mean()
        return pd.DataFrame(
            [(block["season"].iloc[0], *share) for share in title_shares.items()]
        )

    leaders = (
        matchups.groupBy(*_BLOCK_KEY)
        .applyInPandas(find_block_leaders, _LEADERS_SCHEMA)
        .repartition("season", "conference")
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInPandas(merge_block_leaders, _LEADERS_SCHEMA)
    )
    blocks = matchups.groupBy(*_BLOCK_KEY).cogroup(leaders.groupBy(*_BLOCK_KEY))
    return blocks.applyInPandas(
        compute_shares, "season int, team string, title_probability double"
    )


def _make_simulator() -> Callable[[pd.DataFrame], pd.DataFrame]:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def simulate(block: pd.DataFrame) -> pd.DataFrame:
        """Simulate conference win totals, with one row per simulation and one column per team."""
        wins = {
            team: np.zeros(SIMULATIONS, np.int64) for team in block["team"].unique()
        }
        for matchup in block[block["in_conference"]].itertuples():
            wins[matchup.team] += matchup.wins
            if games := matchup.games_left:
                # Both sides sample wins for the team whose name sorts first, so their draws agree.
                is_first = matchup.team < matchup.opponent
                win_prob = round(matchup.chance if is_first else 1 - matchup.chance, 9)
                samples = np.random.default_rng(matchup.seed).binomial(
                    games, win_prob, SIMULATIONS
                )
                wins[matchup.team] += samples if is_first else games - samples
        return pd.DataFrame(wins)

    return simulate

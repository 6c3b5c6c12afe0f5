"""Compare duplicate records of a play across the two teams' pulls and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import time_bucket
from playlake.functions.football import has_play_key
from playlake.operators.copies import content_hash, find_skewed_games
from playlake.operators.sequences import OrderedGroups
from playlake.operators.skew import (
    broadcast_if_small,
    colocate,
    find_crowded,
    join_with_salting,
    look_up,
)
from playlake.schemas import PLAY_KEY

MATCH_WINDOW_SECONDS = 14 * 24 * 3600

# Columns compared between the two teams' pulls.
_COMPARED_COLUMNS = ("yards_gained", "ppa")


def double_pull_audit(plays: DataFrame) -> DataFrame:
    """Return each game's duplication ratio and counts of partially pulled and conflicting plays."""
    keyed_plays = plays.where(has_play_key())
    copies = keyed_plays.select(
        *PLAY_KEY, "pulled_team", content_hash().alias("content")
    )
    by_coverage = (
        colocate(copies, ["game_id"], find_skewed_games(plays))
        .groupBy(*PLAY_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("pulled_team").alias("seen_in"),
            (F.min("content") != F.max("content")).alias("differs"),
        )
        .groupBy("game_id", "seen_in")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("plays"),
            F.count_if("differs").alias("differing"),
        )
    )
    pull_counts = keyed_plays.groupBy("game_id").agg(
        F.count_distinct("pulled_team").alias("pulls")
    )
    partial_plays = F.when(F.col("seen_in") < F.col("pulls"), F.col("plays")).otherwise(
        0
    )
    return (
        by_coverage.join(pull_counts, "game_id")
        .groupBy("game_id", "pulls")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("plays").alias("distinct_plays"),
            (F.sum("copies") / F.sum("plays")).alias("inflation"),
            F.sum(partial_plays).alias("partial_plays"),
            F.sum("differing").alias("conflicting_plays"),
        )
    )


def build_revision_history(plays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of plays, with each version's record count in ``copies``.

    A new version starts whenever a record differs from the previous one, even if it reverts to
    earlier values.
    """
    skewed_games = find_skewed_games(plays)
    records = plays.where(has_play_key()).select(
        *PLAY_KEY,
        "record_id",
        "yards_gained",
        "ppa",
        "landed_at",
        content_hash().alias("content"),
    )
    records = colocate(records, PLAY_KEY, skewed_games).distinct()
    is_version_start = ~F.equal_null("content", "earlier")
    # The exclusive end of a version is the start of the next, or one past the play's last record.
    end_record_no = F.when(F.col("next.starts"), F.col("next.record_no")).otherwise(
        F.coalesce("next.record_no", "record_no") + 1
    )
    return (
        OrderedGroups.of(records, PLAY_KEY, ["record_id"], skewed_games)
        .neighbours("content", earlier=-1, later=1)
        .running(record_no=F.lit(1), version_no=is_version_start.cast("int"))
        .where(is_version_start | F.isnull("later"))
        .neighbours(
            F.struct(is_version_start.alias("starts"), "record_no", "landed_at"), next=1
        )
        .rows()
        .where(is_version_start)
        .select(
            *PLAY_KEY,
            F.col("version_no").cast("int"),
            "yards_gained",
            "ppa",
            F.col("landed_at").alias("valid_from"),
            F.when(F.col("next.starts"), F.col("next.landed_at")).alias("valid_to"),
            (end_record_no - F.col("record_no")).alias("copies"),
        )
    )


def get_home_away_copies(plays: DataFrame) -> DataFrame:
    """Return records from the home or away team's own pull, with the columns to compare."""
    return (
        plays.where(has_play_key())
        .select(
            *PLAY_KEY,
            "record_id",
            "landed_at",
            F.equal_null("pulled_team", "home").alias("from_home"),
            F.equal_null("pulled_team", "away").alias("from_away"),
            *_COMPARED_COLUMNS,
        )
        .where("from_home OR from_away")
    )


def filter_conflicting_copies(copies: DataFrame) -> DataFrame:
    """Filter ``get_home_away_copies`` output to plays that both teams pulled and that conflict.

    Only this small subset needs to be paired. ``copies`` is read twice.
    """
    mismatch_condition = " OR ".join(
        f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in _COMPARED_COLUMNS
    )
    conflicting_keys = (
        copies.groupBy(*PLAY_KEY)
        .agg(
            F.expr(
                f"bool_or(from_home) AND bool_or(from_away) AND ({mismatch_condition}) AS is_contested"
            )
        )
        .where("is_contested")
        .select(*PLAY_KEY)
    )
    return copies.join(
        broadcast_if_small(conflicting_keys), list(PLAY_KEY), "left_semi"
    )


def find_conflicting_pairs(
    copies: DataFrame, within_seconds: int = MATCH_WINDOW_SECONDS
) -> DataFrame:
    """Pair conflicting home and away copies of a play that landed at most ``within_seconds`` apart.

    The input is deduplicated ``get_home_away_copies`` output, and at least one copy in a pair must
    have ``is_new`` set. Matching copies are never paired: each home copy is first joined to the
    distinct away values in nearby time buckets, and only mismatches are joined back to the away
    records. Copies of a skewed play are spread across tasks on both sides of the join.
    """

    def select_side(side: str) -> DataFrame:
        return copies.where(F.col(f"from_{side}")).select(
            *PLAY_KEY,
            F.col("record_id").alias(f"{side}_record_id"),
            F.col("is_new").alias(f"{side}_is_new"),
            F.unix_micros("landed_at").alias(f"{side}_micros"),
            time_bucket("landed_at", within_seconds).alias(f"{side}_slot"),
            F.struct(*_COMPARED_COLUMNS).alias(f"{side}_reading"),
        )

    home = select_side("home")
    away = select_side("away")
    skewed_keys = find_crowded(copies, PLAY_KEY)
    join_keys = [*PLAY_KEY, "away_slot", "away_reading", "away_is_new"]
    nearby_buckets = F.sequence(F.col("away_slot") - 1, F.col("away_slot") + 1)
    away_values = (
        away.select(*join_keys)
        .distinct()
        .withColumn("home_slot", F.explode(nearby_buckets))
    )
    mismatches = look_up(
        home, away_values, [*PLAY_KEY, "home_slot"], skewed_keys
    ).where("home_reading <> away_reading AND (home_is_new OR away_is_new)")
    pairs = (
        join_with_salting(mismatches, away, join_keys)
        if skewed_keys
        else mismatches.join(away, join_keys)
    )
    gap_micros = F.abs(F.col("home_micros") - F.col("away_micros"))
    return pairs.where(gap_micros <= within_seconds * 1_000_000).select(
        "home_record_id",
        "away_record_id",
        *PLAY_KEY,
        F.col("home_reading.yards_gained").alias("home_yards"),
        F.col("away_reading.yards_gained").alias("away_yards"),
        F.col("home_reading.ppa").alias("home_ppa"),
        F.col("away_reading.ppa").alias("away_ppa"),
    )

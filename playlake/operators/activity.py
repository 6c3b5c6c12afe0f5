"""Sliding-window and session aggregations of game-day activity by event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import alias_columns, all_not_null, time_bucket
from playlake.operators.copies import find_skewed_games
from playlake.operators.skew import look_up, repartition_by_row_count
from playlake.schemas import PLAY_KEY

SLIDE_SECONDS = 15 * 60
SLOTS_PER_WINDOW = 4
SESSION_GAP_SECONDS = 15 * 60


def play_slots(plays: DataFrame) -> DataFrame:
    """Aggregate to one row per play and 15-minute ``slot``, with scoring and big-play flags."""
    return (
        plays.where(all_not_null(*PLAY_KEY, "wallclock"))
        .groupBy(time_bucket("wallclock", SLIDE_SECONDS).alias("slot"), *PLAY_KEY)
        .agg(
            F.bool_or("scoring").alias("is_scoring"),
            F.bool_or(football.is_big_play()).alias("is_big"),
        )
    )


def windows_over(slots: DataFrame) -> DataFrame:
    """Explode each row into one row per window covering its ``slot``, keyed by ``first_slot``."""
    slot = F.col("slot")
    return slots.withColumn(
        "first_slot", F.explode(F.sequence(slot - SLOTS_PER_WINDOW + 1, slot))
    )


def explode_window_slots(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per ``slot`` that it covers."""
    first_slot = F.col("first_slot")
    return windows.select(
        F.explode(F.sequence(first_slot, first_slot + SLOTS_PER_WINDOW - 1)).alias(
            "slot"
        )
    )


def aggregate_window_activity(slots: DataFrame) -> DataFrame:
    """Count distinct games, plays, scoring plays and big plays per window from ``play_slots``.

    ``slots`` is scanned three times. A play is counted only at its earliest slot in each window,
    so counts can be pre-aggregated by slot before they are exploded into windows.
    """
    window_count_exprs = {
        "plays": _count_windows_as_first(F.lit(True)),
        "scoring_plays": _count_windows_as_first(F.col("is_scoring")),
        "big_plays": _count_windows_as_first(F.col("is_big")),
    }
    counts_by_slot = (
        repartition_by_row_count(slots, PLAY_KEY, slots.count())
        .select("slot", *alias_columns(window_count_exprs))
        .groupBy("slot", *window_count_exprs)
        .count()
    )
    sum_exprs = {
        name: f"sum(if(slot - first_slot < {name}, count, 0))"
        for name in window_count_exprs
    }
    play_counts = (
        windows_over(counts_by_slot)
        .groupBy("first_slot")
        .agg(*alias_columns(sum_exprs))
    )
    game_counts = (
        windows_over(slots.select("slot", "game_id").distinct())
        .groupBy("first_slot")
        .agg(F.count_distinct("game_id").alias("games"))
    )

    def slot_to_timestamp(slot: Column) -> Column:
        return F.timestamp_seconds(slot * SLIDE_SECONDS)

    return game_counts.select(
        "first_slot",
        slot_to_timestamp(F.col("first_slot")).alias("window_start"),
        slot_to_timestamp(F.col("first_slot") + SLOTS_PER_WINDOW).alias("window_end"),
        "games",
    ).join(play_counts, "first_slot")


def _count_windows_as_first(condition: Column) -> Column:
    """Count the windows in which a row is the first of its play to match ``condition``.

    Windows are counted backwards from the latest one that covers the row's slot.
    """
    play_window = Window.partitionBy(*PLAY_KEY).orderBy("slot")
    preceding_window = play_window.rowsBetween(Window.unboundedPreceding, -1)
    slots_since_match = F.col("slot") - F.max(F.when(condition, F.col("slot"))).over(
        preceding_window
    )
    return F.when(
        condition, F.least(slots_since_match, F.lit(SLOTS_PER_WINDOW))
    ).otherwise(0)


def play_times(plays: DataFrame) -> DataFrame:
    """Select the play key and event time, dropping rows where either is null."""
    return plays.where(all_not_null(*PLAY_KEY, "wallclock")).select(
        *PLAY_KEY, "wallclock"
    )


def game_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize ``play_times`` rows per game, splitting on gaps longer than ``gap_seconds``."""
    sessions = _assign_session_numbers(events, gap_seconds).groupBy(
        "game_id", "session_no"
    )
    return sessions.agg(
        F.min("wallclock").alias("first_play_at"),
        F.max("wallclock").alias("last_play_at"),
        F.count_distinct("play_id").alias("plays"),
    ).select("game_id", "first_play_at", "last_play_at", "plays")


def _assign_session_numbers(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_no`` without shuffling a game into one partition, as ``session_window`` would.

    Events in the same ``gap_seconds``-long slot always share a session, so only the slots need
    sorting. A game has about 15 slots regardless of its row count.
    """
    slot_key = ["game_id", "slot"]
    slotted_events = events.withColumn("slot", time_bucket("wallclock", gap_seconds))
    event_micros = F.unix_micros("wallclock")
    game_window = Window.partitionBy("game_id").orderBy("slot")
    idle_micros = F.col("first_micros") - F.lag("last_micros").over(game_window)
    session_numbers = (
        slotted_events.groupBy(*slot_key)
        .agg(
            F.min(event_micros).alias("first_micros"),
            F.max(event_micros).alias("last_micros"),
        )
        .withColumn("follows_pause", idle_micros > gap_seconds * 1_000_000)
        .select(
            *slot_key, F.count_if("follows_pause").over(game_window).alias("session_no")
        )
    )
    return look_up(
        slotted_events.distinct(), session_numbers, slot_key, find_skewed_games(events)
    )

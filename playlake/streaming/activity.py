"""Event-time sliding windows and sessions, which late data may update at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.operators import activity
from playlake.schemas import PLAY_KEY
from playlake.sources.keyed_table import KeyedTable
from playlake.sources.lake import Lake
from playlake.sources.storage import cached
from playlake.streaming.runs import for_each_batch, game_bucket, append_state, start

# Windows and their state use four-week partitions, so a game day reads only one partition.
_SLOTS_PER_PARTITION = 4 * 7 * 24 * 3600 // activity.SLIDE_SECONDS

WINDOWS_SCHEMA = {
    "first_slot": "bigint",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "games": "bigint",
    "plays": "bigint",
    "scoring_plays": "bigint",
    "big_plays": "bigint",
    "span": "bigint",
}

SESSIONS_SCHEMA = {
    "game_id": "bigint",
    "first_play_at": "timestamp",
    "last_play_at": "timestamp",
    "plays": "bigint",
    "bucket": "bigint",
}


def windows_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table maintained by ``start_play_windows``."""
    return KeyedTable(
        spark,
        lake.path("live/windows"),
        WINDOWS_SCHEMA,
        ["first_slot", "span"],
        ["span"],
    )


def start_play_windows(
    plays: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain exact activity counts for one-hour windows, recomputing those a batch affects."""

    def recompute_windows(batch: DataFrame, _batch_id: int) -> None:
        with cached(
            activity.play_slots(batch).withColumn("span", _slot_partition("slot"))
        ) as slots:
            state = append_state(
                slots, lake.path("state/play_slots"), ["slot", *PLAY_KEY], "span"
            )
            affected_windows = activity.windows_over(slots.select("slot").distinct())
            window_plays = state.look_up(
                activity.explode_window_slots(affected_windows).withColumn(
                    "span", _slot_partition("slot")
                )
            )
            windows = activity.aggregate_window_activity(window_plays).join(
                affected_windows, "first_slot", "left_semi"
            )
            table = windows_table(batch.sparkSession, lake)
            table.replace(windows.withColumn("span", _slot_partition("first_slot")))

    projected_plays = plays.select(*PLAY_KEY, "wallclock", "scoring", "yards_gained")
    return start(
        for_each_batch(projected_plays, recompute_windows), lake, "play_windows", every
    )


def sessions_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table maintained by ``start_game_sessions``."""
    path = lake.path("live/sessions")
    return KeyedTable(spark, path, SESSIONS_SCHEMA, ["game_id", "bucket"], ["bucket"])


def start_game_sessions(
    plays: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain each game's sessions of continuous play.

    All sessions of a batch's games are replaced, since a late row may extend one or merge two.
    """

    def recompute_sessions(batch: DataFrame, _batch_id: int) -> None:
        state = append_state(
            batch, lake.path("state/play_times"), [*PLAY_KEY, "wallclock"], "bucket"
        )
        sessions = activity.game_sessions(
            state.look_up(batch.select("game_id", "bucket"))
        )
        table = sessions_table(batch.sparkSession, lake)
        table.replace(sessions.withColumn("bucket", game_bucket()))

    play_times = activity.play_times(plays).withColumn("bucket", game_bucket())
    return start(
        for_each_batch(play_times, recompute_sessions), lake, "game_sessions", every
    )


def _slot_partition(slot_col: str) -> Column:
    return F.floor(F.col(slot_col) / _SLOTS_PER_PARTITION)

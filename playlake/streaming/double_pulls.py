"""Compare the home and away teams' API pulls for a game as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.revisions import (
    filter_conflicting_copies,
    find_conflicting_pairs,
    get_home_away_copies,
)
from playlake.schemas import PLAY_KEY
from playlake.sources.lake import Lake
from playlake.sources.storage import cached
from playlake.streaming.runs import (
    BatchLog,
    for_each_batch,
    game_bucket,
    append_state,
    start,
)

MISMATCHES_SCHEMA = {
    "home_record_id": "bigint",
    "away_record_id": "bigint",
    "game_id": "bigint",
    "play_id": "string",
    "home_yards": "int",
    "away_yards": "int",
    "home_ppa": "double",
    "away_ppa": "double",
}


def mismatches_log(spark: SparkSession, lake: Lake) -> BatchLog:
    """Return the table that ``start_matching`` appends to."""
    return BatchLog(spark, lake.path("live/disagreements"), MISMATCHES_SCHEMA)


def start_matching(
    plays: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append each home/away record pair with mismatched yards or ppa exactly once.

    A pair is emitted by the batch in which the second of its two records arrives.
    """

    def append_mismatches(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.selectExpr("*", f"{batch_id}L AS batch").withColumn(
            "bucket", game_bucket()
        )
        state = append_state(
            incoming, lake.path("state/side_copies"), [*PLAY_KEY, "record_id"], "bucket"
        )
        copies = state.look_up(incoming.select(*PLAY_KEY, "bucket"))
        # Redelivered records are deduplicated and do not count as new.
        is_new = (F.min("batch") == batch_id).alias("is_new")
        with cached(
            filter_conflicting_copies(copies).groupBy(*batch.columns).agg(is_new)
        ) as records:
            mismatches_log(batch.sparkSession, lake).append(
                find_conflicting_pairs(records), batch_id
            )

    return start(
        for_each_batch(get_home_away_copies(plays), append_mismatches),
        lake,
        "double_pulls",
        every,
    )

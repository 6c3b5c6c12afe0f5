"""Deduplicate plays by keeping the latest record of each.

Each extract contains both teams' plays, so a game between two extracted teams is ingested twice.
The source also revises plays later. ``(game_id, play_id)`` identifies a play, and its latest record
is the one with the highest ``record_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.football import has_play_key
from playlake.operators.sequences import OrderedGroups
from playlake.operators.skew import (
    SkewedKeys,
    colocate,
    find_crowded,
    group_rows,
    with_join_hint,
    repartition_by_row_count,
)
from playlake.schemas import PLAY_KEY, PROCESSED_SCHEMA, SOURCE_COLUMNS, WEEK_KEY


def find_skewed_games(plays: DataFrame) -> SkewedKeys | None:
    """Return the game ids with too many rows for one task, or None if there are none."""
    return find_crowded(plays.where("game_id IS NOT NULL"), ["game_id"])


def content_hash() -> Column:
    """Return a 64-bit hash of a record's source fields, to avoid shuffling the fields themselves.

    Only records of the same play are compared, so a collision hides a revision with probability
    1 in 2 ** 64. ``xxhash64`` skips nulls, so a null indicator for each field is hashed too.
    """
    null_flags = (
        f"{field} IS NULL"
        for field in (*SOURCE_COLUMNS, "clock.minutes", "clock.seconds")
    )
    return F.expr(f"xxhash64({', '.join((*SOURCE_COLUMNS, *null_flags))})")


def latest_plays(plays: DataFrame, *columns: Column | str, where: Column) -> DataFrame:
    """Return the key and ``columns`` of each play whose latest record matches ``where``.

    There is no fallback to an older record if the latest one fails the predicate. The predicate
    and columns are evaluated at the scan, so only the required data is shuffled. Unless a game is
    skewed, the result is partitioned by game and later per-game steps need no further shuffle.

    The processed table has no record ids, so a record is chosen deterministically by content hash.
    """
    return deduplicate_plays(plays, columns, where, find_skewed_games(plays))


def build_play_sequences(
    plays: DataFrame,
    *columns: Column | str,
    where: Column,
    within: Sequence[str],
    order: Sequence[str],
) -> OrderedGroups:
    """Return ``latest_plays`` grouped by game and ``within``, sorted by ``order`` and play id."""
    skewed_games = find_skewed_games(plays)
    deduplicated_df = deduplicate_plays(plays, columns, where, skewed_games)
    return OrderedGroups.of(
        deduplicated_df, ["game_id", *within], [*order, "play_id"], skewed_games
    )


def deduplicate_plays(
    plays: DataFrame,
    columns: Sequence[Column | str],
    where: Column,
    skewed_games: SkewedKeys | None,
) -> DataFrame:
    """Deduplicate like ``latest_plays``, using a precomputed ``find_skewed_games`` result."""
    version = F.col("record_id") if "record_id" in plays.columns else content_hash()
    records = plays.where(has_play_key()).select(
        *PLAY_KEY,
        version.alias("newness"),
        F.when(where, F.struct(*columns)).alias("copy"),
    )
    return (
        colocate(records, ["game_id"], skewed_games)
        .groupBy(*PLAY_KEY)
        .agg(F.expr("max_by(copy, newness) AS copy"))
        .where("copy IS NOT NULL")
        .select(*PLAY_KEY, "copy.*")
    )


def deduplicate(plays: DataFrame) -> DataFrame:
    """Return all columns of each play's latest record, with its record count as ``copies``.

    After counting rows per game, a single shuffle range-partitions them by week and play, ready to
    be written. Only games that are skewed or span several weeks are deduplicated by play key
    beforehand.
    """
    week_columns = [column for column in WEEK_KEY if column in plays.columns]
    records = plays.where(has_play_key()).withColumn("copies", F.lit(1).cast("bigint"))
    needs_pre_dedup = F.count("*") > group_rows(plays.sparkSession)
    for column in week_columns:
        needs_pre_dedup |= (F.min(column) != F.max(column)) | (
            F.count(column) < F.count("*")
        )
    game_stats = records.groupBy("game_id").agg(
        F.count("*").alias("rows"), needs_pre_dedup.alias("is_odd")
    )
    row_count, flagged_game_count = game_stats.agg(
        F.zeroifnull(F.sum("rows")), F.count_if("is_odd")
    ).first()
    if flagged_game_count:
        flagged_games = with_join_hint(
            game_stats.where("is_odd").select("game_id"), flagged_game_count
        )
        deduplicated_df = _get_latest_by_key(
            records.join(flagged_games, "game_id", "left_semi"), PLAY_KEY
        )
        records = (
            records.join(flagged_games, "game_id", "left_anti")
            .unionByName(deduplicated_df)
            .select(*records.columns)
        )
    key = [*week_columns, *PLAY_KEY]
    return _get_latest_by_key(
        repartition_by_row_count(records, key, row_count, in_order=True), key
    )


def _get_latest_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``record_id`` per key, with ``copies`` summed per key."""
    payload = F.struct(
        *(column for column in rows.columns if column not in (*key, "copies"))
    )
    return (
        rows.groupBy(*key)
        .agg(
            F.max_by(payload, "record_id").alias("copy"),
            F.sum("copies").alias("copies"),
        )
        .select(*key, "copy.*", "copies")
        .select(*rows.columns)
    )


def get_latest_landed_plays(converted_df: DataFrame) -> DataFrame:
    """Return each play's latest record from converted raw files, with ``landed_at`` and ``copies``.

    These rows have no record id yet, so they are ranked by landing time, object key and element
    number. Rows with a missing id are collapsed into one row so that the caller can count them.
    """
    key_columns = [F.when(has_play_key(), F.col(key)).alias(key) for key in PLAY_KEY]
    version = F.struct("landed_at", "object_key", "element_no")
    payload = F.struct(
        *(column for column in PROCESSED_SCHEMA if column not in PLAY_KEY), "landed_at"
    )
    # The output ids are the grouping keys, so joining on them needs no further shuffle.
    return (
        converted_df.groupBy(*key_columns)
        .agg(F.max_by(payload, version).alias("copy"), F.count("*").alias("copies"))
        .select(*PLAY_KEY, "copy.*", "copies")
        .select(*PROCESSED_SCHEMA, "landed_at", "copies")
    )

"""Compaction of the small files that repeated loads leave in the processed table.

A week partition is well sized (``in_shape``) if at most one file is under a quarter of the target
size and none is over twice the target. Other partitions are copied to a staging directory and only
written back once the staged row counts are verified. If a run is interrupted in between, the next
run restores any missing rows and leaves the staged copy for manual cleanup. Concurrent writes are
not allowed during compaction.

Files are merged without a shuffle: each task reads about the target size, regardless of partition
size. Only partitions that are still not well sized after merging are shuffled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping
from itertools import accumulate, batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playlake.frames import create_small_df, union_all
from playlake.jobs.convert import ensure_not_streaming_sink
from playlake.schemas import PROCESSED_SCHEMA, WEEK_KEY
from playlake.sources import storage
from playlake.sources.lake import Lake, read_table, write_table

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20

# Merged files compress better than their inputs, so a partition's size estimate may take several
# attempts to converge.
_MAX_ATTEMPTS = 4

# Each week adds a separate scan, so this bounds the size of the query plan.
_WEEKS_PER_WRITE = 100

type Week = tuple[int, int]


def compact(
    spark: SparkSession, lake: Lake, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact partitions as needed; return per-week control totals and before/after file counts."""
    ensure_not_streaming_sink(spark, lake)
    before_df = storage.checkpoint(
        get_partition_file_stats(spark, lake.processed, target_bytes)
    )
    for marker in storage.glob_paths(spark, f"{lake.processed}/_staging/*/complete"):
        stage = marker.removesuffix("/complete")
        if not storage.exists(spark, f"{stage}/applied"):
            _restore_lost_rows(spark, stage, lake)

    to_compact = (
        get_partition_file_stats(spark, lake.processed, target_bytes)
        .where("NOT in_shape")
        .collect()
    )
    if to_compact:
        staging = storage.ManagedFolder(
            spark, f"{lake.processed}/_staging", "compaction"
        )
        weeks = [(row.season, row.week) for row in to_compact]
        source_df = _filter_weeks(lake.read_processed(spark), weeks)
        _merge_files(spark, lake.processed, weeks, f"{staging.path}/rows", target_bytes)
        if _count_rows_by_week(source_df) != _count_rows_by_week(
            read_table(spark, f"{staging.path}/rows", PROCESSED_SCHEMA)
        ):
            raise RuntimeError(
                f"The copy in {staging.path} lacks rows; the table was left as it is."
            )
        storage.touch(spark, f"{staging.path}/complete")
        _rewrite_staged_partitions(spark, staging.path, lake, target_bytes)
        staging.remove()
    log.info("Compacted %d weeks of %s", len(to_compact), lake.processed)

    after_df = get_partition_file_stats(spark, lake.processed, target_bytes)
    return (
        lake.read_processed(spark)
        .groupBy(*WEEK_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("game_id").alias("games"),
            F.sum("yards_gained").alias("total_yards"),
        )
        .join(
            before_df.selectExpr(*WEEK_KEY, "files AS files_before"),
            list(WEEK_KEY),
            "left",
        )
        .join(
            after_df.selectExpr(*WEEK_KEY, "files files_after", "bytes bytes_after"),
            list(WEEK_KEY),
        )
        .fillna({"files_before": 0})
    )


def get_partition_file_stats(
    spark: SparkSession, path: str, target_bytes: int
) -> DataFrame:
    """Return each week partition's number of ``files``, total ``bytes`` and ``in_shape`` flag."""
    reader = spark.read.format("binaryFile")
    files = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(
        path
    )
    partition_pattern = r"/season=(-?\d+)/week=(-?\d+)/[^/]+\z"
    partition_cols = [
        F.regexp_extract("path", partition_pattern, group).try_cast("int").alias(name)
        for group, name in enumerate(WEEK_KEY, start=1)
    ]
    size = F.col("length")
    well_sized = (F.count_if(size < target_bytes / 4) <= 1) & (
        F.max(size) <= 2 * target_bytes
    )
    return (
        files.groupBy(*partition_cols)
        .agg(
            F.count("*").alias("files"),
            F.sum(size).alias("bytes"),
            well_sized.alias("in_shape"),
        )
        .dropna()
    )


def _restore_lost_rows(spark: SparkSession, stage: str, lake: Lake) -> None:
    """Restore rows lost by an interrupted compaction, preserving any rows loaded since."""
    staged_df = read_table(spark, f"{stage}/rows", PROCESSED_SCHEMA)
    current_df = lake.read_processed(spark)
    current_counts = _count_rows_by_week(current_df)
    incomplete_weeks = [
        week
        for week, count in _count_rows_by_week(staged_df).items()
        if current_counts.get(week, 0) < count
    ]
    if incomplete_weeks:
        missing_df = _filter_weeks(staged_df, incomplete_weeks).exceptAll(
            _filter_weeks(current_df, incomplete_weeks)
        )
        write_table(missing_df, lake.processed, WEEK_KEY, append=True)
    storage.touch(spark, f"{stage}/applied")


def _rewrite_staged_partitions(
    spark: SparkSession, stage: str, lake: Lake, target_bytes: int
) -> None:
    """Overwrite partitions from staging. Merging cannot split row groups, so some need a shuffle."""
    staged_df = read_table(spark, f"{stage}/rows", PROCESSED_SCHEMA)
    weeks = [
        row[:2]
        for row in get_partition_file_stats(
            spark, f"{stage}/rows", target_bytes
        ).collect()
    ]

    def get_pending_file_counts() -> dict[Week, int]:
        pending_df = get_partition_file_stats(
            spark, lake.processed, target_bytes
        ).where("NOT in_shape")
        return _target_file_counts(
            _filter_weeks(pending_df, weeks).collect(), target_bytes
        )

    _merge_files(spark, f"{stage}/rows", weeks, lake.processed, target_bytes)
    file_counts = get_pending_file_counts()
    for _ in range(_MAX_ATTEMPTS):
        if file_counts:
            _repartition_and_write(
                _filter_weeks(staged_df, file_counts), file_counts, lake.processed
            )
            file_counts = get_pending_file_counts()
    if file_counts:
        log.warning(
            "%d weeks cannot be cut into files of %d bytes",
            len(file_counts),
            target_bytes,
        )
    storage.touch(spark, f"{stage}/applied")


def _merge_files(
    spark: SparkSession,
    source: str,
    weeks: Iterable[Week],
    path: str,
    target_bytes: int,
) -> None:
    """Merge files so that each task reads up to ``target_bytes`` of a week and writes one file."""
    source_df = read_table(
        _create_compaction_session(spark, target_bytes), source, PROCESSED_SCHEMA
    )
    for batch in batched(weeks, _WEEKS_PER_WRITE):
        batch_df = union_all(_filter_weeks(source_df, [week]) for week in batch)
        _write_file_per_task(batch_df, path)


def _create_compaction_session(spark: SparkSession, task_bytes: int) -> SparkSession:
    """Clone the session, configuring scans to pack up to ``task_bytes`` of files into each task."""
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | scan_conf
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _repartition_and_write(
    rows: DataFrame, files: Mapping[Week, int], path: str
) -> None:
    """Repartition each week evenly over ``files[week]`` dedicated tasks, each writing one file."""
    allocations = zip(
        files.items(), accumulate(files.values(), initial=0), strict=False
    )
    task_ranges_df = create_small_df(
        rows.sparkSession,
        [(*week, count, offset) for (week, count), offset in allocations],
        dict.fromkeys([*WEEK_KEY, "tasks", "first_task"], "int"),
    )
    partition_id = F.col("first_task") + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), "tasks"
    )
    repartitioned_df = (
        rows.join(F.broadcast(task_ranges_df), list(WEEK_KEY))
        .withColumn("task", partition_id.cast("int"))
        .repartitionById(sum(files.values()), "task")
        .select(*PROCESSED_SCHEMA)
    )
    _write_file_per_task(repartitioned_df, path)


def _write_file_per_task(rows: DataFrame, path: str) -> None:
    write_table(
        rows,
        path,
        WEEK_KEY,
        sort_by=["game_id"],
        keep_other_partitions=True,
        rebalance=False,
    )


def _target_file_counts(weeks: list[Row], target_bytes: int) -> dict[Week, int]:
    return {
        (row.season, row.week): math.ceil(row.bytes / target_bytes) for row in weeks
    }


def _filter_weeks(rows: DataFrame, weeks: Iterable[Week]) -> DataFrame:
    return rows.where(F.concat_ws("/", *WEEK_KEY).isin([f"{s}/{w}" for s, w in weeks]))


def _count_rows_by_week(rows: DataFrame) -> dict[Week, int]:
    return {row[:2]: row["count"] for row in rows.groupBy(*WEEK_KEY).count().collect()}

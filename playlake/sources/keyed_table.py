"""Crash-safe upserts into a partitioned Parquet table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from playlake.frames import join_null_safe, create_empty_df
from playlake.schemas import to_ddl
from playlake.sources import storage
from playlake.sources.lake import write_table

# New rows are added to an existing chunk only if it stays within this row count.
CHUNK_ROWS = 1_000_000

_MAX_LISTED = 10_000
_MAX_RANGES = 32

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_COPY_SPLIT_BYTES = 16 * 2**20


class Merged(NamedTuple):
    """Counts of rows inserted and updated by a merge."""

    inserted: int
    updated: int


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys``.

    The first key column must be an integer. Its values are pushed down to the scan, so files
    sorted by it are mostly skipped. ``keys`` is evaluated multiple times.
    """
    candidates = df.where(_build_pushdown_predicate(keys, keys.columns[0]))
    return join_null_safe(candidates, keys.distinct(), keys.columns, "left_semi")


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with integer partition columns that supports upserts by key.

    Each partition consists of chunks: directories holding the key range written by one task. Only
    affected chunks are rewritten. Large inserts are written once as new chunks, while small ones
    are merged into an existing chunk to avoid accumulating small files.

    Overwriting a chunk in place would lose rows if the job failed mid-write, so all output is first
    staged in its final layout. New chunks are then renamed into place and modified ones are copied.
    The next write completes any interrupted commit. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]
    partition_by: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table exists."""
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._chunks_in(self.path).drop("chunk")

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Apply ``filter_by_keys``, pruning partitions if ``keys`` has all partition columns."""
        if not self.exists():
            return self.read()
        self._finish_interrupted()
        return filter_by_keys(self._near(keys), keys).drop("chunk")

    def overwrite(self, rows: DataFrame, in_ranges: bool = False) -> int:
        """Overwrite the whole table and return the number of rows written.

        Set ``in_ranges`` to skip the shuffle if already range-partitioned by partition and key.
        """
        return self._write(self._in_new_chunks(rows, in_ranges), self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for existing keys. ``rows`` is evaluated multiple times."""
        if not self.exists():
            self.overwrite(rows)
            return
        self._finish_interrupted()
        existing = self._near(rows)
        self._rewrite(existing, [], rows, existing.limit(0))

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Delete existing rows that match ``keys`` and insert ``rows``. Idempotent.

        ``keys`` defaults to the keys of ``rows``, which makes this an upsert.
        """
        with storage.cached(rows.select(*self.columns)) as inserts:
            if not self.exists():
                self.overwrite(inserts)
                return
            self._finish_interrupted()
            keys = (inserts if keys is None else keys).select(*self.key)
            existing = self._near(keys)
            deletes = filter_by_keys(existing, keys)
            dirty_chunks = deletes.select(self._folder("chunk")).distinct()
            self._rewrite(
                existing, _to_strings(dirty_chunks.collect()), inserts, deletes
            )

    def merge(self, rows: DataFrame, version: str) -> Merged:
        """Insert new keys and update existing ones if the incoming ``version`` is strictly greater.

        ``rows`` is evaluated multiple times; its keys must be unique and non-null. If the table has
        a ``merge_action`` column, it is set to ``inserted`` or ``updated``. Idempotent.
        """
        if not self.exists():
            return Merged(
                self.overwrite(rows.withColumn("merge_action", F.lit("inserted"))), 0
            )
        self._finish_interrupted()
        existing = self._near(rows.select(*self.key))
        with storage.cached(self._newer(rows, existing, version)) as changes:
            changed_count, updated_count, dirty_chunks = changes.agg(
                F.count("*"), F.count("_stored_in"), F.collect_set("_stored_in")
            ).first()
            deletes = changes.where("_stored_in IS NOT NULL").withColumns(
                self._place("_stored_in")
            )
            self._rewrite(existing, dirty_chunks, changes, deletes)
        return Merged(changed_count - updated_count, updated_count)

    def _newer(self, rows: DataFrame, existing: DataFrame, version: str) -> DataFrame:
        """Return new and updated rows, with each existing key's chunk path in ``_stored_in``."""
        existing_versions = (
            existing.where(_build_pushdown_predicate(rows, self.key[0]))
            .select(*self.key, version, self._folder("chunk"))
            .toDF(*self.key, "_stored_version", "_stored_in")
        )
        return (
            rows.join(existing_versions, list(self.key), "left")
            .where(f"_stored_in IS NULL OR {version} > _stored_version")
            .withColumn(
                "merge_action", F.expr("if(_stored_in IS NULL, 'inserted', 'updated')")
            )
        )

    def _rewrite(
        self,
        existing: DataFrame,
        dirty_chunks: list[str],
        inserts: DataFrame,
        deletes: DataFrame,
    ) -> None:
        """Remove ``deletes`` from ``dirty_chunks`` and add ``inserts`` in a staged commit.

        Each row of ``deletes`` must include its current partition columns and ``chunk``.
        """
        insert_counts = dict(inserts.groupBy(self._folder()).count().collect())
        if not dirty_chunks and not insert_counts:
            return
        target_chunks = self._hosts(existing, insert_counts, dirty_chunks)
        chunks_to_rewrite = {*dirty_chunks, *target_chunks.values()}
        old_rows = existing.where(self._folder("chunk").isin(*chunks_to_rewrite))

        chunk_ids = F.lit(
            [folder.rpartition("=")[2] for folder in target_chunks.values()]
        )
        chunk_map = F.map_from_arrays(F.lit(list(target_chunks)), chunk_ids).cast(
            "map<string, string>"
        )
        inserts = inserts.select(
            *self.columns, chunk_map[self._folder()].alias("chunk")
        )
        output = self._changed_chunks(
            old_rows, inserts.where("chunk IS NOT NULL"), deletes
        )
        if len(target_chunks) < len(insert_counts):
            output = output.unionByName(
                self._in_new_chunks(inserts.where("chunk IS NULL"))
            )

        stage = storage.ManagedFolder(self.spark, f"{self.path}/_staging", "rewrite")
        self._write(output, f"{stage.path}/rows")
        for folder in chunks_to_rewrite - set(
            self._folders_below(f"{stage.path}/rows")
        ):
            storage.ensure_dir(self.spark, f"{stage.path}/emptied/{folder}")
        storage.touch(self.spark, f"{stage.path}/complete")
        self._apply(stage.path)
        stage.remove()

    def _changed_chunks(
        self, old_rows: DataFrame, inserts: DataFrame, deletes: DataFrame
    ) -> DataFrame:
        """Apply deletes and inserts to ``old_rows``, processing each chunk in a single task.

        Deletes are unioned in as tombstones because a join would shuffle all old rows twice.
        """
        chunk_cols = [*self.partition_by, "chunk"]
        key_cols = list(dict.fromkeys([*chunk_cols, *self.key]))
        tombstones = deletes.select(*key_cols).withColumn("_change", F.lit(-1))
        return (
            old_rows.withColumn("_change", F.lit(0))
            .unionByName(inserts.withColumn("_change", F.lit(1)))
            .unionByName(tombstones, allowMissingColumns=True)
            .repartition(*chunk_cols)
            .withColumn(
                "_is_removed", F.min("_change").over(Window.partitionBy(*key_cols)) < 0
            )
            .where("_change > 0 OR NOT _is_removed")
            .select(*old_rows.columns)
        )

    def _hosts(
        self,
        existing: DataFrame,
        insert_counts: dict[str, int],
        dirty_chunks: list[str],
    ) -> dict[str, str]:
        """Pick a chunk that fits each partition's inserts, preferring dirty, then smaller, ones."""
        chunk_sizes = (
            existing.where(self._folder().isin(*insert_counts))
            .groupBy(self._folder(), self._folder("chunk"))
            .count()
            .collect()
        )
        dirty_set = set(dirty_chunks)
        ranked_chunks = sorted(
            chunk_sizes, key=lambda row: (row[1] in dirty_set, -row[2])
        )
        return {
            partition: chunk
            for partition, chunk, row_count in ranked_chunks
            if row_count + insert_counts[partition] <= CHUNK_ROWS
        }

    def _apply(self, stage: str) -> None:
        staged_path = f"{stage}/rows"
        for folder in self._folders_below(staged_path):
            if not storage.exists(self.spark, f"{self.path}/{folder}"):
                storage.publish(
                    self.spark, f"{staged_path}/{folder}", f"{self.path}/{folder}"
                )
        if self._folders_below(staged_path):
            with _use_small_splits(self.spark):
                self._write(
                    self._chunks_in(staged_path), self.path, keep_other_chunks=True
                )
        for folder in self._folders_below(f"{stage}/emptied"):
            empty_df = create_empty_df(self.spark, self.columns).drop(
                *self.partition_by
            )
            write_table(empty_df, f"{self.path}/{folder}")
        storage.touch(self.spark, f"{stage}/applied")

    def _finish_interrupted(self) -> None:
        for marker in storage.glob_paths(
            self.spark, f"{self.path}/_staging/*/complete"
        ):
            stage = marker.removesuffix("/complete")
            if not storage.exists(self.spark, f"{stage}/applied"):
                self._apply(stage)

    def _in_new_chunks(self, rows: DataFrame, in_ranges: bool = False) -> DataFrame:
        chunk_id = F.concat(
            F.lit(f"{uuid.uuid4().hex[:12]}-"), F.spark_partition_id().cast("string")
        )
        range_cols = dict.fromkeys([*self.partition_by, *self.key])
        rows = rows.select(*self.columns)
        return (rows if in_ranges else rows.repartitionByRange(*range_cols)).withColumn(
            "chunk", chunk_id
        )

    def _write(
        self, rows: DataFrame, path: str, keep_other_chunks: bool = False
    ) -> int:
        return write_table(
            rows,
            path,
            [*self.partition_by, "chunk"],
            sort_by=self.key[:1],
            keep_other_partitions=keep_other_chunks,
            rebalance=False,
        )["rows"]

    def _near(self, rows: DataFrame) -> DataFrame:
        """Read the table with ``chunk``, pruning partitions if ``rows`` has all partition columns."""
        if not set(self.partition_by) <= set(rows.columns):
            return self._chunks_in(self.path)
        return self._chunks_in(
            self.path, _to_strings(rows.select(self._folder()).distinct().collect())
        )

    def _chunks_in(self, root: str, folders: Sequence[str] = ("",)) -> DataFrame:
        columns = {**self.columns, "chunk": "string"}
        paths = [f"{root}/{folder}" for folder in folders]
        paths = [path for path in paths if storage.exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", root)
        return reader.parquet(*paths).select(*columns)

    def _folder(self, *subpartition_cols: str) -> Column:
        """Build the path of a row's partition or subpartition, relative to the table root."""
        segments = (
            f"'{name}=' || {name}" for name in (*self.partition_by, *subpartition_cols)
        )
        return F.expr(" || '/' || ".join(segments))

    def _place(self, folder: str) -> dict[str, Column]:
        """Parse the partition columns and ``chunk`` from a column of chunk paths."""
        segments = F.str_to_map(folder, F.lit("/"), F.lit("="))
        partition = {
            name: segments[name].cast(self.columns[name]) for name in self.partition_by
        }
        return {**partition, "chunk": segments["chunk"]}

    def _folders_below(self, root: str) -> list[str]:
        segments = [f"{name}=*" for name in (*self.partition_by, "chunk")]
        chunk_paths = storage.glob_paths(self.spark, "/".join([root, *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in chunk_paths]


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the split size, since a partitioned write sorts each task's entire input."""
    previous_size = spark.conf.get(_SPLIT_SETTING)
    spark.conf.set(_SPLIT_SETTING, _COPY_SPLIT_BYTES)
    try:
        yield
    finally:
        # A write to another table may have already lowered the setting and will restore it.
        if previous_size != str(_COPY_SPLIT_BYTES):
            spark.conf.set(_SPLIT_SETTING, previous_size)


def _to_strings(rows: list[Row]) -> list[str]:
    return [text for (text,) in rows]


def _build_pushdown_predicate(keys: DataFrame, column: str) -> str:
    """Build a selective SQL predicate that covers all values of an integer column in ``keys``.

    Uses an IN list for up to ``_MAX_LISTED`` distinct values, and bounding ranges otherwise.
    """
    conditions = [f"{column} IS NULL"]
    values = keys.select(column).where(f"{column} IS NOT NULL").distinct()
    literals = [str(value) for (value,) in values.take(_MAX_LISTED + 1)]
    if len(literals) > _MAX_LISTED:
        bounds = (F.min(column), F.max(column))
        low, high = values.agg(*bounds).first()
        bins = values.groupBy(F.expr(f"{column} div {(high - low) // _MAX_RANGES + 1}"))
        for _, bin_min, bin_max in bins.agg(*bounds).collect():
            conditions.append(f"({column} >= {bin_min} AND {column} <= {bin_max})")
    elif literals:
        conditions.append(f"{column} IN ({', '.join(literals)})")
    return " OR ".join(conditions)

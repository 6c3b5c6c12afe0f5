"""Data lake layout and I/O helpers for its Snappy-compressed Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions.columns import alias_columns
from playlake.sources import storage


@dataclass(frozen=True)
class Lake:
    """A storage location, local or on any file system that Spark reaches, and what lies in it."""

    root: str

    def __post_init__(self) -> None:
        if not self.root or not self.root.strip():
            raise ValueError("A storage location is required.")
        if set(self.root) & set("*?[]{}"):
            raise ValueError(
                f"Spark would read the storage location {self.root} as a pattern."
            )

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Open the lake at ``root``, or create an application-scoped one on shared storage."""
        return cls(storage.create_work_dir(spark, "lake") if root is None else root)

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the lake root."""
        return f"{self.root.rstrip('/')}/{relative_path}"

    @property
    def processed(self) -> str:
        """The path of the processed table."""
        return self.path("processed")

    @property
    def stats(self) -> str:
        """The path of the statistics table."""
        return self.path("stats/team_game_stats.parquet")

    @property
    def tables(self) -> str:
        """The directory of input tables built from this lake's raw files."""
        return self.path("tables")

    def read_processed(self, spark: SparkSession) -> DataFrame:
        """Read the processed table: one typed row per raw record, partitioned by season and week."""
        return read_table(spark, self.processed, schemas.PROCESSED_SCHEMA)

    def read_stats(self, spark: SparkSession) -> DataFrame:
        """Read the offensive statistics table, with one row per team and game."""
        return read_table(spark, self.stats, schemas.TEAM_GAME_STATS_SCHEMA)


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a Parquet table with the given schema and column order, even if it is empty."""
    df = spark.read.schema(schemas.to_ddl(columns)).parquet(path)
    return df if df.columns == list(columns) else df.select(*columns)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    sort_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    append: bool = False,
    rebalance: bool = True,
    tallies: Mapping[str, Column] | None = None,
    drop: Sequence[str] = (),
) -> dict[str, Any]:
    """Overwrite or append to a table; return the ``rows`` count and the metrics in ``tallies``.

    By default, rows are rebalanced by partition to spread large partitions across tasks and avoid
    small files. Metrics are observed in the write stage, where task retries are not double-counted.
    Columns in ``drop`` are available to the metrics but are not written.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    observation = Observation()
    (
        rows.observe(
            observation, F.count("*").alias("rows"), *alias_columns(tallies or {})
        )
        .drop(*drop)
        .write.mode("append" if append else "overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .parquet(path, partitionBy=list(partition_by) or None, compression="snappy")
    )
    return observation.get


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    write_table(rows, path)
    return read_table(rows.sparkSession, path, dict(rows.dtypes))


def materialize_temp_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a table on shared storage until the application ends.

    For large datasets this outperforms a checkpoint, since downstream reads can prune columns.
    """
    return overwrite_table(rows, storage.create_work_dir(rows.sparkSession, label))


@contextmanager
def temporary_table(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize_temp_table``, but deleted on exit. Reads with ``reader``, if given."""
    spark = reader or rows.sparkSession
    temp_dir = storage.ManagedFolder(spark, storage.get_shared_folder(spark), label)
    try:
        write_table(rows, temp_dir.path)
        yield read_table(spark, temp_dir.path, dict(rows.dtypes))
    finally:
        temp_dir.remove()


def get_table_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a table's data files without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        .load(path)
    )
    return files.agg(F.sum("length")).first()[0] or 0

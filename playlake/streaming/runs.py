"""Shared streaming utilities: query startup, state tables and a per-batch output log."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playlake.frames import create_empty_df
from playlake.sources import storage
from playlake.sources.keyed_table import KeyedTable
from playlake.sources.lake import Lake, read_table, temporary_table, write_table

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16

_GAMES_PER_BUCKET = 4096
_NUM_BUCKETS = 4096


def start(
    writer: DataStreamWriter, lake: Lake, name: str, interval: str | None
) -> StreamingQuery:
    """Start the named stream, or resume it from its checkpoint.

    The stream triggers at the given ``interval``, such as ``"1 minute"``. Without one, it processes
    all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=lake.path(f"checkpoints/{name}")
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to about one task per core for streams that run within this block.

    Spark defaults to one task per file, and scheduling those takes longer than converting small
    files. A value already set on the session is not overridden.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS),
    )
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def for_each_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its batch id.

    Spark cannot prune columns through ``process_batch``, so ``df`` should have only those it needs.
    """
    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def for_each_update_batch(
    aggregates: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like ``for_each_batch``, for an aggregation whose batches hold the groups with new input.

    Spark disables adaptive query execution for such streams, but joins and writes rely on it. Each
    batch is therefore materialized once and read back in the session that started the stream.
    """

    def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(
            batch, "changes", reader=aggregates.sparkSession
        ) as updates:
            process_batch(updates, batch_id)

    return for_each_batch(aggregates, materialize_and_process)


def game_bucket() -> Column:
    """Return the state partition for a game. Games with nearby ids tend to arrive together."""
    return F.expr(f"pmod(game_id div {_GAMES_PER_BUCKET}, {_NUM_BUCKETS})")


def append_state(
    df: DataFrame, path: str, key_cols: Sequence[str], partition_col: str
) -> KeyedTable:
    """Append a batch to a stream's state table and return the table for key lookups.

    A replayed batch appends its rows again, so downstream computations must ignore duplicates.
    """
    state = KeyedTable(
        df.sparkSession, path, dict(df.dtypes), key_cols, [partition_col]
    )
    state.append(df)
    return state


@dataclass(frozen=True)
class BatchLog:
    """A stream's output, partitioned by batch. The stream itself reads only the latest batch."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless an earlier attempt committed it, and return the stored rows."""
        folder = f"{self.path}/batch={batch_id:d}"
        if not storage.exists(self.spark, f"{folder}/_SUCCESS"):
            write_table(df, folder)
        return read_table(self.spark, folder, self.columns)

    def read(self) -> DataFrame:
        """Read all batches, with each row's batch id in the ``batch`` column."""
        schema = {**self.columns, "batch": "bigint"}
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return read_table(self.spark, self.path, schema)

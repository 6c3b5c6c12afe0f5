"""Convert raw files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.raw_plays import convert_files
from playlake.schemas import PROCESSED_SCHEMA, WEEK_KEY
from playlake.sources.lake import Lake
from playlake.streaming.runs import start


def start_conversion(
    files: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Convert a stream of landed play files and append each to the processed table exactly once.

    Spark's file sink tracks the table's files in its metadata log, so this stream replaces the
    batch conversion and the two must not write to the same lake.
    """
    writer = (
        convert_files(files)
        .select(*PROCESSED_SCHEMA)
        .hint("rebalance", *WEEK_KEY)
        .writeStream.format("parquet")
        .partitionBy(*WEEK_KEY)
        .options(path=lake.processed, compression="snappy")
    )
    return start(writer, lake, "conversion", every)

"""Stage 2: convert raw JSON files to the processed table and verify the output."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.raw_plays import (
    ELEMENT_BITS,
    convert_files,
    number_files,
    number_records,
)
from playlake.operators.raw_quality import classify_records, count_grades_by_file
from playlake.operators.skew import with_join_hint
from playlake.schemas import PROCESSED_SCHEMA, WEEK_KEY
from playlake.sources import landing, storage
from playlake.sources.lake import (
    Lake,
    read_table,
    overwrite_table,
    temporary_table,
    write_table,
)
from playlake.sources.tables import read_plays

log = logging.getLogger(__name__)

FILES_PER_PASS = 1_000_000

LEDGER_SCHEMA = {"object_key": "string", "file_no": "bigint"}

SAMPLE_ROWS = 5
SAMPLE_COLUMNS = (
    *WEEK_KEY,
    "game_id",
    "offense",
    "defense",
    "play_type",
    "yards_gained",
    "ppa",
)


@dataclass(frozen=True)
class ConversionResult:
    """The number of rows written, and how many of them are placeholders for unparsable files."""

    rows: int
    unparsable_files: int


def convert(
    spark: SparkSession, lake: Lake, season: int | None = None
) -> ConversionResult:
    """Rebuild the processed table from the landing area.

    If ``season`` is given, only that season is read and overwritten. No rows are dropped or
    deduplicated, and malformed files, records or timestamps do not fail the job. Spark keeps the
    input file listing in memory, so weeks are processed in batches of about ``FILES_PER_PASS`` files.
    """
    results = [
        write_converted(
            landing.read_paths(spark, folders), lake, season, keep_other_weeks=index > 0
        )
        for index, folders in enumerate(_batch_week_folders(spark, lake, season))
    ]
    return ConversionResult(*map(sum, zip(*map(astuple, results), strict=True)))


def _batch_week_folders(
    spark: SparkSession, lake: Lake, season: int | None
) -> Iterator[list[str]]:
    """Yield one or more batches of week folders, never splitting a week across batches."""
    week_by_folder = landing.list_week_folders(spark, lake, season)
    batch: list[str] = []
    file_count = 0
    for folder in sorted(week_by_folder, key=week_by_folder.get):
        if (
            file_count >= FILES_PER_PASS
            and week_by_folder[folder] != week_by_folder[batch[-1]]
        ):
            yield batch
            batch, file_count = [], 0
        batch.append(folder)
        file_count += storage.count_files(spark, folder)
    yield batch


def write_converted(
    files: DataFrame,
    lake: Lake,
    season: int | None = None,
    keep_other_weeks: bool = False,
) -> ConversionResult:
    """Like ``convert``, but for raw files already loaded into a DataFrame."""
    ensure_not_streaming_sink(files.sparkSession, lake)
    converted = convert_files(files).select(*PROCESSED_SCHEMA, "is_unparsable")
    path, partition_by = lake.processed, WEEK_KEY
    if season is not None:
        # Overwriting the season partition also clears weeks that no longer have any rows.
        converted = converted.where(F.col("season") == season).drop("season")
        path = f"{lake.processed}/season={season:d}"
        partition_by = ("week",)
    write_metrics = write_table(
        converted,
        path,
        partition_by,
        keep_other_partitions=keep_other_weeks,
        tallies={"unparsable_files": F.count_if("is_unparsable")},
        drop=["is_unparsable"],
    )
    log.info(
        "Converted %(rows)d rows; %(unparsable_files)d files were unparsable",
        write_metrics,
    )
    return ConversionResult(**write_metrics)


def ensure_not_streaming_sink(spark: SparkSession, lake: Lake) -> None:
    """Raise ValueError if the processed table is a streaming sink.

    A sink tracks its files in a metadata log, so replacing any would make the table unreadable.
    """
    if storage.exists(spark, f"{lake.processed}/_spark_metadata"):
        raise ValueError(
            f"{lake.processed} is kept by the conversion stream; resume that instead."
        )


def write_processed(plays: DataFrame, lake: Lake) -> int:
    """Overwrite the processed table with ``plays`` and return the row count."""
    ensure_not_streaming_sink(plays.sparkSession, lake)
    return write_table(plays.select(*PROCESSED_SCHEMA), lake.processed, WEEK_KEY)[
        "rows"
    ]


def append_to_plays_table(files: DataFrame, teams: DataFrame, lake: Lake) -> DataFrame:
    """Append raw files not yet loaded into the ``plays`` table and return the updated table.

    The table is stored in the lake's ``tables`` folder with a copy of the team list, so that folder
    can be used as input for the analyses, ratings, models and streams. Existing rows and data files
    are immutable, so a stream over the table sees each record exactly once.

    Files are numbered in a ledger before their rows are written. If a run is interrupted between
    the two steps, the next run completes it with the same record ids.
    """
    spark = files.sparkSession
    path = f"{lake.tables}/plays.parquet"
    # Checkpoint first: teams may have been read from the path that is about to be overwritten.
    teams = storage.checkpoint(teams)
    write_table(teams, f"{lake.tables}/teams.parquet")
    storage.ensure_dir(spark, path)
    file_no = F.shiftright("record_id", ELEMENT_BITS).alias("file_no")
    loaded = read_plays(spark, lake.tables).select(file_no).distinct()
    pending, metrics = storage.checkpoint_with_aggregates(
        _update_ledger(files, lake).join(loaded, "file_no", "left_anti"),
        files=F.count("*"),
    )
    if metrics["files"]:
        new_files = files.join(with_join_hint(pending, metrics["files"]), "object_key")
        write_metrics = write_table(number_records(new_files, teams), path, append=True)
        log.info("Added %d records to %s", write_metrics["rows"], lake.tables)
    return read_plays(spark, lake.tables)


def _update_ledger(files: DataFrame, lake: Lake) -> DataFrame:
    """Assign file numbers to new play files and return the full ledger."""
    spark = files.sparkSession
    path = storage.ensure_dir(spark, f"{lake.tables}/play_files.parquet")
    ledger = read_table(spark, path, LEDGER_SCHEMA)
    max_file_no = ledger.agg(F.max("file_no")).first()[0] or 0
    new_files = files.select("object_key", "landed_at").join(
        ledger, "object_key", "left_anti"
    )
    write_table(
        number_files(storage.checkpoint(new_files), max_file_no), path, append=True
    )
    return read_table(spark, path, LEDGER_SCHEMA)


def convert_with_quarantine(files: DataFrame, lake: Lake) -> DataFrame:
    """Convert usable records, quarantine the rest, and return per-file counts by quality grade.

    Rejected records and unparsable files go to ``quarantine/records`` with their raw text and
    rejection reason. Files are parsed once, into a temporary table shared by all three outputs.
    """
    with temporary_table(classify_records(files), "graded") as graded:
        usable_count = write_processed(
            graded.where(F.col("grade").isin("clean", "damaged")), lake
        )
        rejected = graded.where(F.isnotnull("reason"))
        write_metrics = write_table(
            rejected.select("object_key", "element_no", "reason", "record"),
            lake.path("quarantine/records"),
        )
        log.info(
            "Converted %d records and quarantined %d",
            usable_count,
            write_metrics["rows"],
        )
        return overwrite_table(
            count_grades_by_file(graded), lake.path("quarantine/files")
        )


def verify_processed_table(spark: SparkSession, lake: Lake) -> DataFrame:
    """Validate the processed table's schema and return its row ``count`` by season and week.

    Logs the total and a few sample rows. Raises ValueError on a schema mismatch.
    """
    processed = lake.read_processed(spark)
    counts, metrics = storage.checkpoint_with_aggregates(
        processed.groupBy(*WEEK_KEY).count(), total=F.zeroifnull(F.sum("count"))
    )
    if metrics["total"]:
        dtypes = spark.read.parquet(lake.processed).dtypes
        if dtypes != list(PROCESSED_SCHEMA.items()):
            raise ValueError(
                f"{lake.processed} has the columns {dtypes}, not {PROCESSED_SCHEMA}."
            )
    log.info(
        "%s holds %d rows in %d columns",
        lake.processed,
        metrics["total"],
        len(PROCESSED_SCHEMA),
    )
    for row in processed.select(*SAMPLE_COLUMNS).take(SAMPLE_ROWS):
        log.info("Sample: %s", row.asDict())
    return counts.orderBy(*WEEK_KEY)

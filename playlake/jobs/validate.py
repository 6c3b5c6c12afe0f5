"""Data quality reporting and validation checks for a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.frames import create_small_df
from playlake.functions import football, json_text, object_keys
from playlake.operators.quality import profile_processed_table
from playlake.operators.raw_quality import count_records
from playlake.schemas import PROCESSED_SCHEMA
from playlake.sources.lake import Lake, overwrite_table, get_table_size_bytes

CHECKS_SCHEMA = {
    "check": "string",
    "passed": "boolean",
    "found": "double",
    "expected": "double",
}


def validate(files: DataFrame, lake: Lake) -> DataFrame:
    """Write and return a single-row quality report for the processed table and its source files.

    ``teams`` counts the distinct file names that produced rows. ``compression_ratio`` is the size
    of the raw play files divided by the table's size on disk.
    """
    spark = files.sparkSession
    content = F.col("content")
    has_rows = ~(json_text.is_blank(content) | json_text.is_empty_array(content))
    team_count, raw_bytes = (
        files.where(object_keys.is_play_file())
        .agg(
            F.count_distinct(F.when(has_rows, object_keys.parse_object_key()["file"])),
            F.zeroifnull(F.sum(F.octet_length(content))),
        )
        .first()
    )
    table_bytes = get_table_size_bytes(spark, lake.processed)
    report = profile_processed_table(lake.read_processed(spark)).select(
        "total_plays",
        "stat_rows",
        "schema_columns",
        "seasons",
        F.lit(team_count).cast("bigint").alias("teams"),
        "rejected_records",
        "duplicate_records",
        "null_rate",
        F.try_divide(F.lit(raw_bytes), F.lit(table_bytes)).alias("compression_ratio"),
    )
    return overwrite_table(report, lake.path("reports/validation"))


def check_load(files: DataFrame, report: DataFrame, lake: Lake) -> DataFrame:
    """Write and return the result of each load check, given the ``report`` from ``validate``.

    Reconciles independent counts from the raw files, processed table and statistics to detect
    stale or partially written tables. The compression ratio must be at least its expected value;
    all other checks require an exact match.
    """
    spark = files.sparkSession
    profile = report.first()
    stat_rows, aggregated_plays = (
        lake.read_stats(spark).agg(F.count("*"), F.sum("plays")).first()
    )
    scrimmage_plays = lake.read_processed(spark).where(football.is_scrimmage()).count()
    expected_dtypes = set(PROCESSED_SCHEMA.items())
    dtypes = (
        set(spark.read.parquet(lake.processed).dtypes)
        if profile.total_plays
        else expected_dtypes
    )
    equality_checks = {
        "records_converted": (profile.total_plays, count_records(files)),
        "columns_off_schema": (len({name for name, _ in dtypes ^ expected_dtypes}), 0),
        "team_games_stored": (stat_rows, profile.stat_rows),
        "plays_aggregated": (aggregated_plays or 0, scrimmage_plays),
        "rejected_records": (profile.rejected_records, 0),
        "duplicate_records": (profile.duplicate_records, 0),
    }
    checks = [
        (name, actual == expected, actual, expected)
        for name, (actual, expected) in equality_checks.items()
    ]
    ratio = profile.compression_ratio
    checks.append(("compression_ratio", ratio is None or ratio >= 1, ratio, 1))
    return overwrite_table(
        create_small_df(spark, checks, CHECKS_SCHEMA), lake.path("reports/checks")
    )

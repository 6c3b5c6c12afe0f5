"""Readers for the input tables, each stored as ``NAME.parquet`` (file or folder) in ``data_dir``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playlake import schemas

MAX_BATCH_BYTES = 2**40


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loaded play records, including duplicates and rows with missing ids."""
    return _read_table(spark, data_dir, "plays", schemas.PLAYS_SCHEMA)


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing area archive: one row per object, with its full content."""
    return _repartition_if_small(
        _read_table(spark, data_dir, "raw_files", schemas.RAW_FILES_SCHEMA),
        "object_key",
    )


def read_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object keys in the landing area archive."""
    return _read_table(spark, data_dir, "raw_files", schemas.RAW_FILES_SCHEMA).select(
        "object_key"
    )


def read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source API responses, one row per request attempt."""
    responses = _read_table(
        spark, data_dir, "api_responses", schemas.API_RESPONSES_SCHEMA
    )
    return _repartition_if_small(responses, *schemas.REQUEST_KEY)


def read_api_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source API responses without their payloads."""
    return _read_table(
        spark, data_dir, "api_responses", schemas.API_RESPONSES_SCHEMA
    ).drop("payload")


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the teams, with each team's conference and whether its plays are requested."""
    return _read_table(spark, data_dir, "teams", schemas.TEAMS_SCHEMA)


def read_season_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the season calendar, with the start and end of each week."""
    return _read_table(spark, data_dir, "season_weeks", schemas.SEASON_WEEKS_SCHEMA)


def stream_plays(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the plays table's existing and newly added files as a stream."""
    return (
        spark.readStream.schema(schemas.to_ddl(schemas.PLAYS_SCHEMA)).options(
            **file_stream_options(files_per_batch)
        )
        # The streaming file source only accepts a single file if its path is a glob.
        .parquet(f"{data_dir}/{{plays}}.parquet")
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return streaming file source options that limit the batch size and never skip old files.

    Without ``files_per_batch``, a batch reads all available input up to ``MAX_BATCH_BYTES``. A
    backlog is then processed in a few batches, and a failure reprocesses at most one of them.
    """
    if files_per_batch is None:
        limit = {"maxBytesPerTrigger": str(MAX_BATCH_BYTES)}
    else:
        limit = {"maxFilesPerTrigger": str(files_per_batch)}
    return {"maxFileAge": "36500d", **limit}


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(
        f"{data_dir}/{name}.parquet"
    )


def _repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle; return a large table unchanged.

    JSON text compresses about 20x, so even a small input split can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *partition_cols)

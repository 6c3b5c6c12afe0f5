"""The landing area: one JSON file per API pull, under the lake's ``raw`` folder.

Files are represented as rows of ``object_key``, ``landed_at`` and full ``content``.

Spark's writers choose their own file names and commit them one by one, so tasks write each file
directly under its key using Arrow's file systems (local, S3, GCS, Azure, HDFS).

Storage that Arrow cannot access can be written by Spark, but a file ``NAME`` then becomes a single
part file in a folder ``file=NAME``. The readers in this module support both layouts; other tools
may not, so the folder layout must be enabled with ``spark.playlake.landInFolders``.
"""

from __future__ import annotations

import logging
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.frames import create_empty_df, create_small_df
from playlake.functions.object_keys import WEEK_FOLDER_PATTERN, parse_object_key
from playlake.operators.skew import with_join_hint
from playlake.sources import storage
from playlake.sources.lake import Lake
from playlake.sources.tables import file_stream_options

log = logging.getLogger(__name__)

FOLDER_LAYOUT_SETTING = "spark.playlake.landInFolders"

# Maps Hadoop S3A settings to the equivalent Arrow options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

_WEEK_FOLDER_GLOB = "raw/year=*/week=*"
_LANDING_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "{*.json,part-*.txt}",
}

# Valid in an object key but unsafe in a path: characters that Hadoop rejects, empty path segments,
# and a leading dot or underscore, which would hide the file from Spark or allow path traversal.
# These are percent-encoded on storage, as is the percent sign itself.
_UNSAFE_IN_PATH = re.compile(r"[%:\\\x00-\x1f]|(?:^|(?<=/))[._/]|/\Z")
_MAX_FILENAME_LENGTH = 255

_FILES_PER_TASK = 1000


def land_files(files: DataFrame, lake: Lake) -> int:
    """Write each ``content`` under its ``object_key`` and return the number of new files.

    Landed files are never overwritten, and new files only become visible once complete, so a
    failed task exposes no partial file and is safe to retry. Zero-byte files do not count as
    landed, so empty content is stored as a newline.
    """
    fragments = files.selectExpr("object_key", "1 AS position", "content AS piece")
    location = _task_location(files.sparkSession, lake)
    if location is None:
        return _land_with_spark(fragments.dropDuplicates(["object_key"]), lake)
    return _land_with_arrow(fragments, *location, pieces_per_file=1)


def land_fragments(pieces: DataFrame, lake: Lake) -> int:
    """Like ``land_files``, for files split into rows of ``piece`` and 1-based ``position``.

    Each file's fragments must be sorted within a single partition, as after a window function.
    """
    location = _task_location(pieces.sparkSession, lake)
    if location is None:
        return _land_with_spark(pieces, lake)
    return _land_with_arrow(pieces, *location)


def mark_landed(requests: DataFrame, lake: Lake) -> DataFrame:
    """Add an ``is_landed`` flag for each ``object_key``. Also requires ``season`` and ``week``.

    Tasks look up only these keys in storage, so the cost does not depend on the size of the
    landing area. If Arrow cannot access the storage, Spark lists the relevant week folders instead.
    """
    spark = requests.sparkSession
    location = _task_location(spark, lake)
    if location is None:
        folders = _get_folders_for_rows(requests, lake)
        landed_keys = _list_folders(spark, folders).selectExpr(
            "object_key", "true AS is_landed"
        )
        return requests.join(landed_keys, "object_key", "left").fillna(
            {"is_landed": False}
        )

    is_landed = _make_landed_predicate(*location)

    def check_landed(keys: pa.Array) -> pa.Array:
        return pa.array(map(is_landed, keys.to_pylist()), pa.bool_())

    repartitioned = requests.repartition(
        spark.sparkContext.defaultParallelism, "object_key"
    )
    is_landed_udf = F.arrow_udf(check_landed, "boolean").asNondeterministic()
    return repartitioned.withColumn("is_landed", is_landed_udf("object_key"))


def list_landed_keys(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the ``object_key`` of every landed JSON file, listing week folders on executors."""
    location = _task_location(spark, lake)
    if location is None:
        return list_landed(spark, lake).select("object_key")
    filesystem, root = location

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            files = filesystem.get_file_info(fs.FileSelector(f"{root}/{folder}"))
            keys = [
                f"{folder}/{unquote(file.base_name)}" for file in files if file.size
            ]
            yield pa.record_batch([pa.array(keys, pa.string())], ["object_key"])

    folders = [
        (path.removeprefix(lake.path("")),) for path in list_week_folders(spark, lake)
    ]
    folders_df = create_small_df(spark, folders, {"folder": "string"})
    return folders_df.mapInArrow(list_folders, "object_key string").where(
        "object_key LIKE '%.json'"
    )


def fetch_files(requests: DataFrame, num_files: int, lake: Lake) -> DataFrame:
    """Read the ``content`` of the landed files given by ``object_key``, ``season`` and ``week``.

    ``num_files`` is the number of requested files, used to choose the task count or join hint.
    """
    spark = requests.sparkSession
    keys = requests.select("object_key")
    location = _task_location(spark, lake)
    if location is None:
        files = read_paths(spark, _get_folders_for_rows(requests, lake)).drop(
            "landed_at"
        )
        return files.join(with_join_hint(keys, num_files), "object_key", "left_semi")
    filesystem = location[0]
    resolve_paths = _make_path_resolver(*location)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            file = next(
                info
                for info in filesystem.get_file_info(resolve_paths(key))
                if info.size
            )
            with filesystem.open_input_stream(file.path) as stream:
                content = stream.read().decode(errors="replace")
            yield pa.record_batch({"object_key": [key], "content": [content]})

    num_tasks = max(num_files // _FILES_PER_TASK, spark.sparkContext.defaultParallelism)
    repartitioned = keys.repartition(num_tasks, "object_key")
    return repartitioned.mapInArrow(read_batches, "object_key string, content string")


def list_landed(
    spark: SparkSession, lake: Lake, season: int | None = None, week: int | None = None
) -> DataFrame:
    """List each landed file's ``object_key`` and ``path``, optionally for one season or week."""
    return _list_folders(spark, list(list_week_folders(spark, lake, season, week)))


def find_file(spark: SparkSession, lake: Lake, key: str) -> str | None:
    """Return the Spark-readable path for an object key, or None if the file has not landed."""
    folder_match = re.match(WEEK_FOLDER_PATTERN, key)
    if folder_match is None:
        return None
    week_files = list_landed(
        spark, lake, season=int(folder_match[1]), week=int(folder_match[2])
    )
    row = week_files.where(F.col("object_key") == key).first()
    # Escape glob characters, since Spark's readers treat paths as glob patterns.
    return None if row is None else re.sub(r"[][{}*?]", r"\\\g<0>", row.path)


def read_files(
    spark: SparkSession, lake: Lake, season: int | None = None, week: int | None = None
) -> DataFrame:
    """Read the landed files, optionally for one season or week, without listing other folders."""
    return read_paths(spark, list(list_week_folders(spark, lake, season, week)))


def read_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively read the landed files at the given paths."""
    if not paths:
        return create_empty_df(spark, schemas.RAW_FILES_SCHEMA)
    return _to_raw_files(
        spark.read.options(**_LANDING_READ_OPTIONS).text(paths, wholetext=True)
    )


def read_fragments(spark: SparkSession, lake: Lake, separator: str) -> DataFrame:
    """Read the landed files as rows of ``object_key`` and ``piece``, split on ``separator``.

    A large file is read by multiple tasks.
    """
    folders = list(list_week_folders(spark, lake))
    if not folders:
        return create_empty_df(spark, {"object_key": "string", "piece": "string"})
    texts = spark.read.options(**_LANDING_READ_OPTIONS).text(folders, lineSep=separator)
    return texts.select(_object_key(), F.col("value").alias("piece"))


def stream_files(
    spark: SparkSession, lake: Lake, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly landed files as a stream."""
    reader = spark.readStream.options(
        **_LANDING_READ_OPTIONS, **file_stream_options(files_per_batch)
    )
    return _to_raw_files(reader.text(lake.path(_WEEK_FOLDER_GLOB), wholetext=True))


def list_week_folders(
    spark: SparkSession, lake: Lake, season: int | None = None, week: int | None = None
) -> dict[str, tuple[int, int]]:
    """Map each landing folder to its ``(season, week)``, optionally for one season or week."""
    paths = storage.glob_paths(spark, lake.path(_WEEK_FOLDER_GLOB))
    matches = filter(
        None, (re.search(rf"{WEEK_FOLDER_PATTERN}\Z", path) for path in paths)
    )
    return {
        lake.path(match[0]): (int(match[1]), int(match[2]))
        for match in matches
        if season in (None, int(match[1])) and week in (None, int(match[2]))
    }


def _get_folders_for_rows(rows: DataFrame, lake: Lake) -> list[str]:
    weeks = set(map(tuple, rows.select(*schemas.WEEK_KEY).distinct().collect()))
    return [
        path
        for path, week in list_week_folders(rows.sparkSession, lake).items()
        if week in weeks
    ]


def _list_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return create_empty_df(spark, {"object_key": "string", "path": "string"})
    files = (
        spark.read.format("binaryFile").options(**_LANDING_READ_OPTIONS).load(folders)
    )
    return files.select(_object_key(), "path")


# Functions that run in tasks are nested so that they are serialized by value and executors do not
# need this package installed.
def _make_path_resolver(
    filesystem: fs.FileSystem, root: str
) -> Callable[[str], list[str]]:
    def resolve_paths(key: str) -> list[str]:
        """Return the candidate paths for an object key, with the write path first."""
        escaped_key = _UNSAFE_IN_PATH.sub(lambda match: f"%{ord(match[0]):02X}", key)
        # On a mounted disk, a JVM without a UTF-8 locale silently skips non-ASCII file names.
        ascii_key = quote(escaped_key, safe=string.printable)
        within_limit = max(map(len, ascii_key.split("/"))) <= _MAX_FILENAME_LENGTH
        if (
            isinstance(filesystem, fs.LocalFileSystem)
            and within_limit
            and ascii_key != escaped_key
        ):
            return [f"{root}/{ascii_key}", f"{root}/{escaped_key}"]
        return [f"{root}/{escaped_key}"]

    return resolve_paths


def _make_landed_predicate(
    filesystem: fs.FileSystem, root: str
) -> Callable[[str], bool]:
    resolve_paths = _make_path_resolver(filesystem, root)
    return lambda key: any(
        info.size for info in filesystem.get_file_info(resolve_paths(key))
    )


def _land_with_arrow(
    pieces: DataFrame,
    filesystem: fs.FileSystem,
    root: str,
    pieces_per_file: int | None = None,
) -> int:
    resolve_paths = _make_path_resolver(filesystem, root)
    is_landed = _make_landed_predicate(filesystem, root)

    def write_if_absent(key: str, fragments: Iterable[pa.Scalar]) -> bool:
        if is_landed(key):
            return False
        path = resolve_paths(key)[0]
        folder = path.rpartition("/")[0]
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(temp_path, buffer_size=2**16) as stream:
            for fragment in islice(fragments, pieces_per_file):
                stream.write(fragment.as_buffer() or b"\n")
        filesystem.move(temp_path, path)
        return True

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["object_key"].to_pylist(), batch["piece"], strict=True)
        )
        files = groupby(rows, itemgetter(0))
        num_written = sum(
            write_if_absent(key, map(itemgetter(1), group)) for key, group in files
        )
        yield pa.record_batch({"landed": [num_written]})

    counts = pieces.select("object_key", "piece").mapInArrow(
        write_batches, "landed bigint"
    )
    return counts.agg(F.sum("landed")).first()[0] or 0


def _land_with_spark(pieces: DataFrame, lake: Lake) -> int:
    partition_cols = parse_object_key()
    observation = Observation()
    (
        pieces.join(list_landed(pieces.sparkSession, lake), "object_key", "left_anti")
        .withColumns(partition_cols)
        .where(F.col("file").endswith(".json"))
        .repartition(*partition_cols)
        .observe(observation, F.count_if(F.col("position") == 1).alias("files"))
        .sortWithinPartitions(*partition_cols, "position")
        .select(*partition_cols, "piece")
        # Only new partitions are written. Unlike append, dynamic overwrite commits each as a whole.
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .text(lake.path("raw"), lineSep=" ")
    )
    return observation.get["files"]


def _task_location(spark: SparkSession, lake: Lake) -> tuple[fs.FileSystem, str] | None:
    """Return the Arrow file system and root path that tasks use to access the lake.

    Return None if only Spark can access it and the folder layout is allowed.
    """
    location = _arrow_location(spark, storage.ensure_dir(spark, lake.root))
    folder_layout_enabled = spark.conf.get(FOLDER_LAYOUT_SETTING, "false") == "true"
    if location is None and not (
        folder_layout_enabled or storage.is_in_work_dir(spark, lake.root)
    ):
        raise OSError(
            f"Arrow cannot reach {lake.root}, so files cannot be written under their keys. "
            f"Set {FOLDER_LAYOUT_SETTING}=true to land each in a folder file=NAME instead."
        )
    return location


def _arrow_location(
    spark: SparkSession, folder: str
) -> tuple[fs.FileSystem, str] | None:
    """Return the Arrow file system and path for a Spark-created folder, or None if inaccessible."""
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    try:
        if scheme == "s3a":
            path = rest.lstrip("/")
            filesystem = fs.S3FileSystem(
                **get_s3_options(spark, path.partition("/")[0])
            )
        else:
            filesystem, path = fs.FileSystem.from_uri(
                f"{scheme}:{quote(rest, safe='/:@')}"
            )
        is_visible = filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError, ValueError) as error:
        log.warning("Arrow cannot open %s: %s", folder, error)
        return None
    return (filesystem, path) if is_visible else None


def get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return the endpoint and credentials that Spark uses for a bucket, as Arrow options."""
    options = {}
    for hadoop_key, arrow_option in _S3_OPTIONS.items():
        for prefix in ("fs.s3a", f"fs.s3a.bucket.{bucket}"):
            if value := storage.get_hadoop_conf(spark, f"{prefix}.{hadoop_key}"):
                options[arrow_option] = value
    return options


def _to_raw_files(texts: DataFrame) -> DataFrame:
    return texts.select(
        _object_key(),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def _object_key() -> Column:
    """Derive the input file's object key. Its URI percent-encodes the already encoded path."""

    def percent_decode(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    relative_uri = F.regexp_extract(
        "_metadata.file_path", rf"^.*/({WEEK_FOLDER_PATTERN}/.+)", 1
    )
    path = percent_decode(
        F.regexp_replace(relative_uri, r"/file=([^/]+)/part-[^/]+\.txt\z", "/$1")
    )
    # Files written by other tools may have an unescaped percent sign in their name.
    return F.coalesce(percent_decode(path), path).alias("object_key")

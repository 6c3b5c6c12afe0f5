"""Shared storage utilities: working folders, checkpoints and basic file system operations.

Data that must survive executor loss is stored in the folder set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playlake.functions.columns import alias_columns

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class ManagedFolder:
    """A new, uniquely named folder. It is the only kind of path that the library removes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._files, self._location = _get_fs_and_path(spark, self.path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Remove the folder and everything in it."""
        self._files.delete(self._location, True)

    def until_exit(self) -> str:
        """Mark the folder for deletion on application exit and return its path."""
        self._files.deleteOnExit(self._location)
        return self.path


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder on storage shared by all executors.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it uses a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        context.setCheckpointDir(configured_dir or _local_temp_dir(spark))
    return _warn_if_not_shared(context.master, context.getCheckpointDir())


@cache
def _warn_if_not_shared(master: str, folder: str) -> str:
    """Return the folder, warning once if it is a local path that executors may not share."""
    if not _is_local(master) and str(folder).startswith("file:"):
        log.warning(
            "%s must be mounted on every executor, or its files will be lost.", folder
        )
    return folder


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def _local_temp_dir(spark: SparkSession) -> str:
    if not _is_local(spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return ManagedFolder(
        spark, Path(tempfile.gettempdir()).as_uri(), "playlake"
    ).until_exit()


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted on application exit."""
    return ManagedFolder(spark, get_shared_folder(spark), label).until_exit()


def is_in_work_dir(spark: SparkSession, path: str) -> bool:
    """Return whether a path is in this application's private folder, which no other tool reads."""
    return path.startswith(f"{spark.sparkContext.getCheckpointDir()}/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame on shared storage and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, *alias_columns(aggregates)))
    return checkpointed, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return _warn_if_not_shared(
        spark.sparkContext.master, filesystem.makeQualified(hadoop_path).toString()
    )


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staging folder to its final path, which must not already exist."""
    filesystem, target = _get_fs_and_path(spark, path)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(
        _get_fs_and_path(spark, staged)[1], target
    ):
        raise OSError(f"Could not publish {staged} as {path}.")


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files in a folder without holding the listing in memory."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getFileCount()


def get_hadoop_conf(spark: SparkSession, name: str) -> str | None:
    """Return a file system setting from the session, falling back to the Hadoop configuration."""
    return spark.conf.get(name, None) or spark._jsc.hadoopConfiguration().get(name)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob. Intended for folders and marker files, not data files."""
    filesystem, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects. PySpark has no public API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Incremental in-season load: convert only new files and recompute only the affected games.

Each run writes its plays, file manifest and ledger to its own partitions, then commits by writing
a completion marker. Files from an uncommitted run are picked up again by a retry or any later run.
Completed runs are immutable: rerunning one is a no-op, and files that have landed since are
processed under the next run number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.frames import create_empty_df
from playlake.functions.columns import alias_columns
from playlake.operators.game_stats import compute_team_game_stats
from playlake.operators.raw_plays import convert_files, play_files
from playlake.schemas import PROCESSED_SCHEMA, TEAM_GAME_STATS_SCHEMA, WEEK_KEY, to_ddl
from playlake.sources import landing, storage
from playlake.sources.keyed_table import KeyedTable, filter_by_keys
from playlake.sources.lake import Lake, write_table

FILES_SCHEMA = {"object_key": "string", "season": "int", "week": "int"}

_WEEK_TOTALS = {
    "team_games": "count(*)",
    "scrimmage_plays": "sum(plays)",
    "total_yards": "sum(total_yards)",
}
_COUNT_COLUMNS = ("new_files", "new_rows", "touched_team_games", *_WEEK_TOTALS)
LEDGER_SCHEMA = {
    "run_no": "int",
    "season": "int",
    "week": "int",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}


def list_completed_runs(spark: SparkSession, lake: Lake) -> list[int]:
    """Return the run numbers that have a completion marker."""
    markers = storage.glob_paths(spark, lake.path("updates/finished/*"))
    return [int(marker.rpartition("/")[2]) for marker in markers]


def read_updated_plays(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the converted rows of all completed runs, using the processed table's schema."""
    return _read_runs(
        spark, lake, "plays", PROCESSED_SCHEMA, list_completed_runs(spark, lake)
    )


def updated_stats_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of team-game statistics over ``read_updated_plays``, keyed by game."""
    key_columns = ["game_id", *WEEK_KEY]
    return KeyedTable(
        spark, lake.path("updates/stats"), TEAM_GAME_STATS_SCHEMA, key_columns, WEEK_KEY
    )


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ledger of each completed run's additions per week and the resulting weekly totals."""
    return _read_runs(
        spark, lake, "ledger", LEDGER_SCHEMA, list_completed_runs(spark, lake)
    )


@dataclass
class IncrementalUpdate:
    """The convert and aggregate stages of an incremental run. Each returns its output row count."""

    spark: SparkSession
    lake: Lake
    run_no: int
    _is_converted: bool = False

    def convert(self) -> int:
        """Convert landed play files that no completed run has processed."""
        spark, lake = self.spark, self.lake
        completed_runs = list_completed_runs(spark, lake)
        if self.run_no in completed_runs:
            return 0
        loaded_files = _read_runs(spark, lake, "files", FILES_SCHEMA, completed_runs)
        new_keys = landing.list_landed_keys(spark, lake).join(
            loaded_files, "object_key", "left_anti"
        )
        manifest_metrics = write_table(play_files(new_keys), self._folder("files"))
        files = landing.fetch_files(
            self._own("files", FILES_SCHEMA), manifest_metrics["rows"], lake
        )
        converted = convert_files(files).select(*PROCESSED_SCHEMA)
        write_metrics = write_table(
            converted, self._folder("plays"), WEEK_KEY, sort_by=["game_id"]
        )
        self._is_converted = True
        return write_metrics["rows"]

    def aggregate(self) -> int:
        """Recompute statistics for games with new plays, write the ledger and commit the run."""
        spark, lake = self.spark, self.lake
        completed_runs = list_completed_runs(spark, lake)
        if self.run_no in completed_runs:
            return 0
        if not self._is_converted:
            raise RuntimeError(
                "The new files were not converted, so the run stays unfinished."
            )
        files = self._own("files", FILES_SCHEMA)
        new_plays = self._own("plays", PROCESSED_SCHEMA)
        weeks = files.select(*WEEK_KEY).distinct().collect()
        partitions = [f"season={season}/week={week}" for season, week in weeks]
        plays = _read_runs(
            spark,
            lake,
            "plays",
            PROCESSED_SCHEMA,
            [*completed_runs, self.run_no],
            partitions,
        )

        table = updated_stats_table(spark, lake)
        affected_keys, metrics = storage.checkpoint_with_aggregates(
            compute_team_game_stats(new_plays).select(*table.key),
            team_games=F.count("*"),
        )
        table.replace(compute_team_game_stats(filter_by_keys(plays, affected_keys)))

        ledger = files.groupBy(*WEEK_KEY).agg(F.count("*").alias("new_files"))
        for df, agg_exprs in (
            (new_plays, {"new_rows": "count(*)"}),
            (affected_keys, {"touched_team_games": "count(*)"}),
            (table.look_up(files.select(*WEEK_KEY)), _WEEK_TOTALS),
        ):
            weekly_totals = df.groupBy(*WEEK_KEY).agg(*alias_columns(agg_exprs))
            ledger = ledger.join(weekly_totals, list(WEEK_KEY), "left")
        write_table(ledger.fillna(0), self._folder("ledger"))
        storage.touch(spark, lake.path(f"updates/finished/{self.run_no:d}"))
        return metrics["team_games"]

    def _folder(self, table_name: str) -> str:
        return self.lake.path(f"updates/{table_name}/run_no={self.run_no:d}")

    def _own(self, table_name: str, schema: Mapping[str, str]) -> DataFrame:
        return _read_runs(self.spark, self.lake, table_name, schema, [self.run_no])


def _read_runs(
    spark: SparkSession,
    lake: Lake,
    table_name: str,
    schema: Mapping[str, str],
    runs: list[int],
    partitions: Sequence[str] = ("",),
) -> DataFrame:
    """Read a table's rows for the given runs and partitions, without listing any other paths."""
    root = lake.path(f"updates/{table_name}")
    paths = (
        f"{root}/run_no={run_no}/{partition}"
        for run_no in runs
        for partition in partitions
    )
    existing_paths = [path for path in paths if storage.exists(spark, path)]
    if not existing_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(to_ddl(schema)).option("basePath", root)
    return reader.parquet(*existing_paths).select(*schema)

"""Run the pipeline stages in order: ingest, convert and aggregate."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlake.frames import create_small_df
from playlake.jobs.aggregate import write_stats
from playlake.jobs.convert import convert
from playlake.jobs.ingest import fetch_pending, ingest
from playlake.jobs.update import IncrementalUpdate
from playlake.operators.game_stats import compute_team_game_stats
from playlake.operators.ingest import SEASONS, build_request_grid
from playlake.operators.reports import league_averages
from playlake.sources.lake import Lake
from playlake.sources.landing import land_files
from playlake.sources.source_api import SourceApi
from playlake.sources.tables import read_api_responses, read_raw_files, read_teams

log = logging.getLogger(__name__)

INGEST = "1-Ingest"
CONVERT = "2-Convert"
AGGREGATE = "3-Aggregate"

SUMMARY_SCHEMA = {
    "stage": "string",
    "status": "string",
    "row_count": "bigint",
    "error": "string",
}


@dataclass(frozen=True)
class StageOutcome:
    """The result of a stage: ``OK``, ``FAILED`` with its error, or ``SKIPPED``."""

    stage: str
    status: str
    seconds: float = 0.0
    row_count: int | None = None
    error: str | None = None

    def __str__(self) -> str:
        rows_suffix = "" if self.row_count is None else f", {self.row_count} rows"
        error_suffix = "" if self.error is None else f": {self.error.splitlines()[0]}"
        return f"{self.stage} {self.status} in {self.seconds:.1f} s{rows_suffix}{error_suffix}"


@dataclass(frozen=True)
class RunSummary:
    """The outcomes of a run's stages, in execution order."""

    outcomes: tuple[StageOutcome, ...]

    def __str__(self) -> str:
        return "\n".join(map(str, self.outcomes))

    @property
    def exit_code(self) -> int:
        """1 if any stage failed, else 0."""
        return int(any(outcome.status == "FAILED" for outcome in self.outcomes))

    def raise_if_failed(self) -> None:
        """Raise RuntimeError for the first failed stage. Call before using the output tables."""
        for outcome in self.outcomes:
            if outcome.status == "FAILED":
                raise RuntimeError(f"{outcome.stage} failed: {outcome.error}")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the summary as a DataFrame with one row per stage."""
        rows = [(o.stage, o.status, o.row_count, o.error) for o in self.outcomes]
        return create_small_df(spark, rows, SUMMARY_SCHEMA)


def run_stages(
    spark: SparkSession,
    lake: Lake,
    data_dir: str,
    run_no: int = 1,
    source: SourceApi | None = None,
    skip: Collection[str] = (),
    seasons: Collection[int] = SEASONS,
) -> RunSummary:
    """Run a full load for the teams in ``data_dir``, from a live API or responses recorded there.

    Each stage reads the previous stage's persisted output, so it is attempted even if an earlier
    stage fails. Rerunning after an interruption produces the same tables as an uninterrupted run:
    landed files are skipped, and the processed and statistics tables are overwritten.
    """

    def run_aggregate() -> int:
        row_count = write_stats(
            compute_team_game_stats(lake.read_processed(spark)), lake
        )
        log.info(
            "League averages: %s",
            league_averages(lake.read_stats(spark)).first().asDict(),
        )
        return row_count

    run_ingest = partial(_run_ingest, spark, lake, data_dir, run_no, source, seasons)
    stages = {
        INGEST: run_ingest,
        CONVERT: lambda: convert(spark, lake).rows,
        AGGREGATE: run_aggregate,
    }
    return _execute_stages(stages | dict.fromkeys(skip))


def run_update(
    spark: SparkSession,
    lake: Lake,
    data_dir: str,
    run_no: int,
    source: SourceApi | None = None,
    seasons: Collection[int] = SEASONS,
) -> RunSummary:
    """Run the pipeline incrementally on new files, writing to the lake's ``updates`` folder.

    Run 0 is the initial load: it lands the raw file archive instead of calling the source API.
    """

    def run_ingest() -> None:
        if run_no == 0:
            land_files(read_raw_files(spark, data_dir), lake)
        else:
            _run_ingest(spark, lake, data_dir, run_no, source, seasons)

    update = IncrementalUpdate(spark, lake, run_no)
    return _execute_stages(
        {INGEST: run_ingest, CONVERT: update.convert, AGGREGATE: update.aggregate}
    )


def _run_ingest(
    spark: SparkSession,
    lake: Lake,
    data_dir: str,
    run_no: int,
    source: SourceApi | None,
    seasons: Collection[int],
) -> None:
    request_grid = build_request_grid(read_teams(spark, data_dir), seasons)
    if source is None:
        responses = read_api_responses(spark, data_dir)
    else:
        responses = fetch_pending(lake, request_grid, source, run_no)
    ingest(lake, request_grid, responses, run_no)


def session_failure_summary() -> RunSummary:
    """Return a summary with all stages skipped, for a run whose Spark session failed to start."""
    return _execute_stages(dict.fromkeys((INGEST, CONVERT, AGGREGATE)))


def _execute_stages(
    stages: Mapping[str, Callable[[], int | None] | None],
) -> RunSummary:
    outcomes = []
    for stage, func in stages.items():
        outcomes.append(
            StageOutcome(stage, "SKIPPED")
            if func is None
            else _execute_stage(stage, func)
        )
        log.info("%s", outcomes[-1])
    return RunSummary(tuple(outcomes))


def _execute_stage(stage: str, func: Callable[[], int | None]) -> StageOutcome:
    start_time = time.monotonic()
    try:
        outcome_fields = {"status": "OK", "row_count": func()}
    except Exception as error:
        log.exception("%s failed", stage)
        outcome_fields = {
            "status": "FAILED",
            "error": f"{type(error).__name__}: {error}",
        }
    return StageOutcome(stage, seconds=time.monotonic() - start_time, **outcome_fields)

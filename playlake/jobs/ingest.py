"""Stage 1: land one raw JSON file per tracked team, season and week."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.ingest import (
    OUTCOMES,
    build_landing_files,
    resolve_request_outcomes,
)
from playlake.sources import landing, storage
from playlake.sources.lake import Lake, overwrite_table
from playlake.sources.source_api import SourceApi

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestRun:
    """A run's request ``outcomes``, counts by outcome (``tally``) and number of plays landed."""

    outcomes: DataFrame
    tally: dict[str, int]
    plays_landed: int


def ingest(
    lake: Lake, request_grid: DataFrame, responses: DataFrame, run_no: int = 1
) -> IngestRun:
    """Land one run's API responses for the requests that have no file yet.

    The landing area is the only record of progress, so a later run retries exactly the requests
    that failed, were empty or were never attempted. Failed requests do not fail the job, but a
    failed write does, so every successful request has a file.
    """
    # Snapshot the landed status before writing any files.
    requests, metrics = storage.checkpoint_with_aggregates(
        landing.mark_landed(request_grid, lake), pending=F.count_if(~F.col("is_landed"))
    )
    outcomes, counts = storage.checkpoint_with_aggregates(
        resolve_request_outcomes(requests, responses, run_no, metrics["pending"]),
        **{outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES},
        plays=F.zeroifnull(F.sum("plays_landed")),
    )
    plays_landed = counts.pop("plays")
    if counts["success"]:
        run_responses = responses.where(F.col("run_no") == run_no)
        landing.land_files(
            build_landing_files(outcomes, run_responses, counts["success"]), lake
        )
    log.info("Ingest run %d: %s; %d plays landed", run_no, counts, plays_landed)
    return IngestRun(outcomes.drop("response_id"), counts, plays_landed)


def fetch_pending(
    lake: Lake, request_grid: DataFrame, source: SourceApi, run_no: int = 1
) -> DataFrame:
    """Fetch, store and return API responses for the requests that have no landed file yet."""
    pending = (
        landing.mark_landed(request_grid, lake)
        .where("NOT is_landed")
        .select(*request_grid.columns)
    )
    return overwrite_table(
        source.fetch(pending, run_no), lake.path(f"api_responses/run-{run_no:d}")
    )

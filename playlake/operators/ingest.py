"""Plan source API requests and resolve their outcomes from the responses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import time_bucket
from playlake.functions.json_text import json_array_size, strip_line_breaks
from playlake.functions.object_keys import pull_key
from playlake.operators.skew import MAX_BROADCAST_ROWS, with_join_hint
from playlake.schemas import REQUEST_KEY
from playlake.sources.source_api import (
    BACKOFF_BASE,
    MAX_ATTEMPTS,
    HTTP_TOO_MANY_REQUESTS,
)

# The seasons and weeks that are requested for each tracked team.
SEASONS = range(2021, 2026)
WEEKS = range(1, 16)

OUTCOMES = ("success", "skipped", "empty", "failed")

_HOUR_SECONDS = 3600


def build_request_grid(
    teams: DataFrame, seasons: Iterable[int] = SEASONS, weeks: Iterable[int] = WEEKS
) -> DataFrame:
    """Build one request per tracked team, season and week, with its target object key."""

    def explode_distinct(values: Iterable[int]) -> Column:
        return F.explode(F.lit(sorted(set(values))).cast("array<int>"))

    return (
        teams.where("tracked")
        .withColumn("season", explode_distinct(seasons))
        .withColumn("week", explode_distinct(weeks))
        .select(*REQUEST_KEY, pull_key("team").alias("object_key"))
    )


def find_pending_requests(
    request_grid: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Return the requests whose ``object_key`` has not landed yet."""
    return request_grid.join(landed_files, "object_key", "left_anti").select(
        *request_grid.columns
    )


def resolve_request_outcomes(
    requests: DataFrame, responses: DataFrame, run_no: int, pending_count: int
) -> DataFrame:
    """Resolve each request's outcome for one run. ``pending_count`` is the number not yet landed.

    A request with ``is_landed`` set is ``skipped``. Otherwise its first terminal response decides:
    a valid, non-empty JSON array is a ``success``; an empty array or a client error other than a
    rate limit is ``empty``. A request with no terminal response is ``failed``.
    """
    # With few pending requests, a broadcast semi join filters responses at the scan. In a large
    # backfill, shuffling the payloads would cost more than also parsing those of landed requests.
    if pending_count <= MAX_BROADCAST_ROWS:
        pending_keys = F.broadcast(requests.where("NOT is_landed").select(*REQUEST_KEY))
        responses = responses.join(pending_keys, list(REQUEST_KEY), "left_semi")
    element_count = F.col("answer.elements")
    outcome = (
        F.when(F.col("is_landed"), "skipped")
        .when(element_count > 0, "success")
        .when(element_count == 0, "empty")
        .otherwise("failed")
    )
    return (
        requests.join(
            _get_terminal_responses(responses, run_no), list(REQUEST_KEY), "left"
        )
        .withColumn("answer", F.when(~F.col("is_landed"), F.col("answer")))
        .select(
            *REQUEST_KEY,
            "object_key",
            outcome.alias("outcome"),
            "answer.attempt",
            F.nullifzero(element_count).cast("bigint").alias("plays_landed"),
            "answer.response_id",
        )
    )


def _get_terminal_responses(responses: DataFrame, run_no: int) -> DataFrame:
    """Return each request's first terminal response as ``answer``, shuffling only payload sizes."""
    status = F.col("http_status")
    is_non_retryable = status.between(400, 499) & (status != HTTP_TOO_MANY_REQUESTS)
    element_count = F.when(status == 200, json_array_size(F.col("payload"))).when(
        is_non_retryable, 0
    )
    terminal_response = F.when(
        F.isnotnull("elements"), F.struct("attempt", "response_id", "elements")
    )
    return (
        _filter_allowed_attempts(responses)
        .where(F.col("run_no") == run_no)
        .withColumn("elements", element_count)
        .groupBy(*REQUEST_KEY)
        .agg(F.min(terminal_response).alias("answer"))
    )


def build_landing_files(
    outcomes: DataFrame, responses: DataFrame, success_count: int
) -> DataFrame:
    """Return the ``object_key`` and single-line ``content`` for each successful request.

    ``success_count`` determines the join hint. A response that was logged twice produces duplicate
    rows; the landing step writes it once.
    """
    successful_requests = outcomes.where("outcome = 'success'").select(
        "response_id", "object_key"
    )
    return (
        responses.where("http_status = 200")
        .join(with_join_hint(successful_requests, success_count), "response_id")
        .select("object_key", strip_line_breaks(F.col("payload")).alias("content"))
    )


def summarize_request_health(responses: DataFrame) -> DataFrame:
    """Summarize responses, retries, failures by type and wait seconds per run and UTC hour."""
    status = F.col("http_status")
    rate_limited = status == HTTP_TOO_MANY_REQUESTS
    server_error = status >= 500
    network_failure = status.isNull()
    backoff = F.pow(F.lit(BACKOFF_BASE), "attempt").cast("bigint")
    retry_delay = (
        F.when(rate_limited, F.coalesce("retry_after", backoff))
        .when(server_error | network_failure, backoff)
        .otherwise(0)
    )
    hour_start = F.timestamp_seconds(
        time_bucket("requested_at", _HOUR_SECONDS) * _HOUR_SECONDS
    )
    return (
        _filter_allowed_attempts(responses)
        .drop("payload", "failure")
        .distinct()
        .groupBy("run_no", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct(*REQUEST_KEY).alias("requests"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(rate_limited).alias("rate_limited"),
            F.count_if(server_error).alias("server_errors"),
            F.count_if(network_failure).alias("network_failures"),
            F.sum(retry_delay).alias("wait_seconds"),
        )
    )


def _filter_allowed_attempts(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("attempt").between(1, MAX_ATTEMPTS))

"""Fetch plays from the source HTTP API on the executors.

The result is a response log with the ``api_responses`` schema, which is the input to ingestion.
This is the only module that executors must be able to import.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.schemas import API_RESPONSES_SCHEMA, REQUEST_KEY, to_ddl

# Retries back off for BACKOFF_BASE ** attempt seconds, unless the response sets Retry-After.
MAX_ATTEMPTS = 5
BACKOFF_BASE = 2
TIMEOUT_SECONDS = 30

HTTP_TOO_MANY_REQUESTS = 429

_ATTEMPTS_SCHEMA = {
    name: type_
    for name, type_ in API_RESPONSES_SCHEMA.items()
    if name not in ("response_id", "run_no")
}


class ApiResponse(NamedTuple):
    """The result of one attempt: an HTTP status and body, or the type of network ``failure``."""

    http_status: int | None = None
    payload: str | None = None
    retry_after: int | None = None
    failure: str | None = None

    def is_decisive(self) -> bool:
        """Return whether the response is final and should not be retried."""
        if self.http_status != 200:
            return (
                self.http_status in range(400, 500)
                and self.http_status != HTTP_TOO_MANY_REQUESTS
            )
        try:
            return isinstance(json.loads(self.payload or ""), list)
        except ValueError:
            return False


def http_get(request: Request) -> ApiResponse:
    """Send a request. HTTP errors and network failures are returned rather than raised."""
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return ApiResponse(
                response.status, response.read().decode("utf-8", "replace")
            )
    except HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return ApiResponse(
            error.code,
            retry_after=int(retry_after) if retry_after.isdecimal() else None,
        )
    except (OSError, HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        return ApiResponse(failure="timeout" if timed_out else "connection")


@dataclass(frozen=True)
class SourceApi:
    """Client for the plays endpoint at ``url``, with concurrency and rate limit settings."""

    url: str
    token: str | None = field(default=None, repr=False)
    connections: int = 1
    pause_seconds: float = 0.25
    get: Callable[[Request], ApiResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, requests: DataFrame, run_no: int) -> DataFrame:
        """Return one row per request attempt. Save the result: recomputing calls the API again."""
        return (
            requests.select(*REQUEST_KEY)
            .repartition(self.connections, *REQUEST_KEY)
            .mapInPandas(self._fetch_batches, to_ddl(_ATTEMPTS_SCHEMA))
            .withColumn("run_no", F.lit(run_no))
            .withColumn("response_id", F.xxhash64("run_no", *REQUEST_KEY, "attempt"))
            .select(*API_RESPONSES_SCHEMA)
        )

    def tries(self, team: str, season: int, week: int) -> Iterator[dict]:
        """Yield each attempt of one request, retrying until a final response or ``MAX_ATTEMPTS``."""
        query = urlencode(
            {"seasonType": "regular", "year": season, "week": week, "team": team}
        )
        request = Request(f"{self.url}?{query}")
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        delay = self.pause_seconds
        for attempt in range(1, MAX_ATTEMPTS + 1):
            self.sleep(delay)
            metadata = {"attempt": attempt, "requested_at": datetime.now(UTC)}
            response = self.get(request)
            yield {
                "team": team,
                "season": season,
                "week": week,
                **metadata,
                **response._asdict(),
            }
            if response.is_decisive():
                return
            delay = (
                BACKOFF_BASE**attempt
                if response.retry_after is None
                else response.retry_after
            )

    def _fetch_batches(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                yield pd.DataFrame(self.tries(*request), columns=list(_ATTEMPTS_SCHEMA))

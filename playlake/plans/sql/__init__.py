"""Reference implementations of the queries in DuckDB SQL, one file per query.

The statements read the input tables through views of the same names. They favor clarity over
performance, so they serve as both a readable specification and an independent check of the Spark
code. Common CTEs live in ``shared``, and a ``{name}`` placeholder includes another SQL file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources import files

# Listed in dependency order: each CTE may reference the ones before it.
_SHARED_CTES = (
    "latest_plays",
    "league_plays",
    "game_scores",
    "game_sides",
    "request_grid",
    "decisive_answers",
    "files_after_ingest",
    "files_by_run",
    "landed_files",
    "parsed_files",
    "play_files",
    "raw_elements",
    "converted_plays",
    "counted_plays",
    "team_games",
)

# Per-query overrides of the CTEs used as input to the conversion or the statistics.
_FULL_LOAD_INPUTS = {
    "landed_files": "files_after_ingest",
    "counted_plays": "converted_plays",
}
_INPUT_OVERRIDES = {
    "refresh_stats_for_late_pulls": {"counted_plays": "latest_plays"},
    "incremental_lake_update": {"landed_files": "files_by_run"},
    "run_all_stages": _FULL_LOAD_INPUTS,
    "end_to_end_after_restart": _FULL_LOAD_INPUTS,
}


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the executable SQL statement for a query."""
    return with_shared_ctes(_read_sql(name), _INPUT_OVERRIDES.get(name))


def with_shared_ctes(body: str, overrides: Mapping[str, str] | None = None) -> str:
    """Prepend the shared CTEs that ``body`` depends on, applying any source ``overrides``."""
    overrides = overrides or {}
    definitions: list[str] = []
    for cte in reversed(_SHARED_CTES):
        if re.search(rf"\b{cte}\b", " ".join([body, *definitions])):
            sql = (
                f"FROM {overrides[cte]}"
                if cte in overrides
                else _read_sql(f"shared/{cte}")
            )
            definitions.insert(0, f"{cte} AS MATERIALIZED (\n{sql})")
    return (
        f"WITH {', '.join(definitions)}\nSELECT * FROM (\n{body})"
        if definitions
        else body
    )


def _read_sql(name: str) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_/]+)\}", lambda match: _read_sql(match[1]), sql)

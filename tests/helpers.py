"""Helpers for building small test tables and comparing results."""

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from playlake import schemas
from playlake.functions.object_keys import key_for
from playlake.plans import sql

TABLES = {
    "plays": schemas.PLAYS_SCHEMA,
    "raw_files": schemas.RAW_FILES_SCHEMA,
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    "teams": schemas.TEAMS_SCHEMA,
    "season_weeks": schemas.SEASON_WEEKS_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.PLAYS_SCHEMA["clock"]: pa.struct(
        {"minutes": pa.int32(), "seconds": pa.int32()}
    ),
}

_numbers = count(1)


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def make_play(**overrides):
    """Build a play with unique record and play IDs: a first-down rush by home team A against B."""
    record_id = next(_numbers)
    return {
        "record_id": record_id,
        "game_id": 1,
        "drive_id": "d1",
        "play_id": f"p{record_id:09d}",
        "drive_number": 1,
        "play_number": 1,
        "offense": "A",
        "defense": "B",
        "home": "A",
        "away": "B",
        "offense_score": 0,
        "defense_score": 0,
        "period": 1,
        "clock": {"minutes": 10, "seconds": 0},
        "yards_to_goal": 70,
        "down": 1,
        "distance": 10,
        "yards_gained": 4,
        "scoring": False,
        "play_type": "Rush",
        "season": 2024,
        "week": 1,
        "pulled_team": "A",
        "landed_at": utc(2024, 9, 2),
        **overrides,
    }


def make_game(home, away, home_points, away_points, **overrides):
    """Build a single play that sets the final score of a new game."""
    return make_play(
        **{
            "game_id": next(_numbers),
            "home": home,
            "away": away,
            "offense": home,
            "defense": away,
            "offense_score": home_points,
            "defense_score": away_points,
            **overrides,
        }
    )


def make_raw_file(content, team="A", season=2024, week=1, landed_at=utc(2024, 9, 2)):
    """Build a ``raw_files`` row, serializing non-string content as JSON."""
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "object_key": key_for(season, week, team),
        "landed_at": landed_at,
        "content": text,
    }


def make_source_play(**overrides):
    """Build a ``make_play`` record in the source API's format."""
    row = make_play(**overrides)
    return {field.member: row.get(field.column) for field in schemas.SOURCE_FIELDS}


def make_response(payload, **overrides):
    """Build an API response row, by default for run 1, attempt 1, team A, week 1 of 2024."""
    return {
        "response_id": next(_numbers),
        "run_no": 1,
        "season": 2024,
        "week": 1,
        "team": "A",
        "attempt": 1,
        "requested_at": utc(2024, 9, 2),
        "http_status": 200,
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
        **overrides,
    }


def make_tracked_teams(*names):
    """Build a tracked ``teams`` row for each name."""
    return [{"team": name, "conference": "East", "tracked": True} for name in names]


def arrow_table(name, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[type_] for column, type_ in TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows))


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def write_tables(data_dir, **table_rows):
    """Write all input tables as Parquet, empty unless provided, and return the directory."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, table_rows.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def run_duckdb(data_dir, query):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def query_rows(data_dir, query):
    """Run a query that may use the shared CTEs, such as ``latest_plays``, and return tuples."""
    return to_tuples(run_duckdb(data_dir, sql.with_shared_ctes(query)))


def records(result):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    return [tuple(map(_normalize_timezone, row.values())) for row in records(result)]


def read_data_files(data_dir, pattern="*.parquet"):
    """Read matching files recursively and return their bytes, keyed by relative path."""
    files = (path for path in Path(data_dir).rglob(pattern) if path.is_file())
    return {str(path.relative_to(data_dir)): path.read_bytes() for path in files}


def assert_same_table(actual, expected, ordered=False):
    """Assert equal column names, types and rows. Doubles are compared with a tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(to_tuples(actual), to_tuples(expected), ordered)


def assert_same_rows(actual, expected, ordered=False, tolerance=1e-9):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert tuple(actual_row) == tuple(
                _approx_if_float(value, tolerance) for value in expected_row
            )
    assert len(actual) == len(expected)


def _column_types(table):
    return [(field.name, field.type.id) for field in table.schema]


def _approx_if_float(value, tolerance):
    return (
        pytest.approx(value, rel=tolerance, abs=tolerance)
        if isinstance(value, float)
        else value
    )


def _normalize_timezone(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]

"""Column names and types of every table that the library reads or stores."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class SourceField(NamedTuple):
    """One field of a play: its name in the source's JSON, its column and its type."""

    member: str
    column: str
    type: str


# The 27 fields that the source delivers for a play, in the source's order.
SOURCE_FIELDS = (
    SourceField("gameId", "game_id", "bigint"),
    SourceField("driveId", "drive_id", "string"),
    SourceField("id", "play_id", "string"),
    SourceField("driveNumber", "drive_number", "int"),
    SourceField("playNumber", "play_number", "int"),
    SourceField("offense", "offense", "string"),
    SourceField("offenseConference", "offense_conference", "string"),
    SourceField("offenseScore", "offense_score", "int"),
    SourceField("defense", "defense", "string"),
    SourceField("defenseConference", "defense_conference", "string"),
    SourceField("defenseScore", "defense_score", "int"),
    SourceField("home", "home", "string"),
    SourceField("away", "away", "string"),
    SourceField("period", "period", "int"),
    SourceField("clock", "clock", "struct<minutes:int,seconds:int>"),
    SourceField("offenseTimeouts", "offense_timeouts", "int"),
    SourceField("defenseTimeouts", "defense_timeouts", "int"),
    SourceField("yardline", "yardline", "int"),
    SourceField("yardsToGoal", "yards_to_goal", "int"),
    SourceField("down", "down", "int"),
    SourceField("distance", "distance", "int"),
    SourceField("yardsGained", "yards_gained", "int"),
    SourceField("scoring", "scoring", "boolean"),
    SourceField("playType", "play_type", "string"),
    SourceField("playText", "play_text", "string"),
    SourceField("ppa", "ppa", "double"),
    SourceField("wallclock", "wallclock", "timestamp"),
)

SOURCE_COLUMNS = {field.column: field.type for field in SOURCE_FIELDS}

PLAY_KEY = ("game_id", "play_id")
WEEK_KEY = ("season", "week")
REQUEST_KEY = ("team", "season", "week")
GAME_KEY = ("game_id", "season", "week", "home", "away")
TEAM_GAME_KEY = ("game_id", "season", "week", "team", "opponent", "is_home")

PROCESSED_SCHEMA = {**SOURCE_COLUMNS, "season": "int", "week": "int"}

PLAYS_SCHEMA = {
    "record_id": "bigint",
    **PROCESSED_SCHEMA,
    "pulled_team": "string",
    "landed_at": "timestamp",
}

RAW_FILES_SCHEMA = {
    "object_key": "string",
    "landed_at": "timestamp",
    "content": "string",
}

API_RESPONSES_SCHEMA = {
    "response_id": "bigint",
    "run_no": "int",
    "season": "int",
    "week": "int",
    "team": "string",
    "attempt": "int",
    "requested_at": "timestamp",
    "http_status": "int",
    "failure": "string",
    "retry_after": "int",
    "payload": "string",
}

TEAMS_SCHEMA = {"team": "string", "conference": "string", "tracked": "boolean"}

SEASON_WEEKS_SCHEMA = {
    "starts_at": "timestamp",
    "ends_at": "timestamp",
    "season": "int",
    "week": "int",
}

TEAM_GAME_STATS_SCHEMA = {
    "game_id": "bigint",
    "season": "int",
    "week": "int",
    "team": "string",
    "opponent": "string",
    "is_home": "boolean",
    "plays": "bigint",
    "total_yards": "bigint",
    "yards_per_play": "double",
    "success_rate": "double",
    "third_down_attempts": "bigint",
    "third_down_conv": "bigint",
    "third_down_pct": "double",
    "big_plays": "bigint",
    "big_play_pct": "double",
    "scoring_plays": "bigint",
    "avg_ppa": "double",
}


def get_source_fields(*columns: str) -> list[SourceField]:
    """The source fields behind some columns."""
    by_column = {field.column: field for field in SOURCE_FIELDS}
    return [by_column[column] for column in columns]


def to_ddl(columns: Mapping[str, str]) -> str:
    """The schema string for a mapping of column names to types."""
    return ", ".join(f"`{name}` {type_}" for name, type_ in columns.items())

"""Object keys in the landing area, such as ``raw/year=2024/week=3/Some_Team_plays.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object key template for a pull: season, week and team name with spaces replaced by underscores.
_PULL_KEY = "raw/year=%d/week=%d/%s_plays.json"

WEEK_FOLDER_PATTERN = r"raw/year=(0*[0-9]{1,9})/week=(0*[0-9]{1,9})"


def key_for(season: int, week: int, team: str) -> str:
    """Build the object key for one pull."""
    return _PULL_KEY % (season, week, team.replace(" ", "_"))


def pull_key(team_col: str) -> Column:
    """Build the same key as ``key_for`` from the ``season``, ``week`` and given team columns."""
    return F.format_string(_PULL_KEY, "season", "week", encode_team_name(team_col))


def encode_team_name(team_col: str) -> Column:
    """Encode a team name for object keys by replacing spaces with underscores."""
    return F.replace(team_col, F.lit(" "), F.lit("_"))


def is_play_file() -> Column:
    """True if ``object_key`` is a play data file rather than a temporary file, marker or backup."""
    return F.col("object_key").rlike(rf"^{WEEK_FOLDER_PATTERN}/[^/]*\.json\z")


def parse_object_key() -> dict[str, Column]:
    """Extract the ``year``, ``week`` and ``file`` name from ``object_key`` as strings."""
    return {
        part: F.regexp_extract("object_key", rf"(?s)^{WEEK_FOLDER_PATTERN}/(.*)", group)
        for group, part in enumerate(("year", "week", "file"), start=1)
    }


def extract_encoded_team() -> Column:
    """Extract the team name from ``object_key``, with spaces still encoded as underscores."""
    return F.regexp_replace(parse_object_key()["file"], r"(_plays)?\.json\z", "")

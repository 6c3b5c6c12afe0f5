"""Extract players, actions and yardage from play descriptions. Each is null if not found."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the phrase after the initiating player's name to an action type.
ACTIONS = {
    "carries for": "rush",
    "throws to": "completion",
    "throws toward": "throw",
    "is brought down": "sack",
    "loses the ball": "fumble",
    "moves the ball": "advance",
    "punts": "punt",
    "kicks off": "kickoff",
    "kicks from": "field_goal",
    "adds the extra point": "extra_point",
    "misses the extra point": "missed_extra_point",
}

_ACTOR_ACTION_PATTERN = rf"^(.+?) ({'|'.join(ACTIONS)})\b"

# A remark may contain nested parentheses. An unclosed remark extends to the end of the text.
_REMARK_PATTERN = r" ?\(Note:(?:[^()]++|\([^()]*+\)?)*+\)?"

# A name ends at the next clause, which starts with a lowercase letter or a number, so a suffix such
# as ", Jr." stays part of the name.
_NAME_PATTERN = r"(.+?)(?:, [-a-z0-9]|\z)"


def clean_play_text() -> Column:
    """Strip officials' remarks from ``play_text``, since they do not credit any player."""
    return F.trim(F.regexp_replace("play_text", _REMARK_PATTERN, ""))


def extract_actor(text: Column) -> Column:
    """Extract the player who initiates the play."""
    return _extract(text, _ACTOR_ACTION_PATTERN)


def action(text: Column) -> Column:
    """Extract the action type, one of the values of ``ACTIONS``."""
    action_map = F.map_from_arrays(F.lit(list(ACTIONS)), F.lit(list(ACTIONS.values())))
    return action_map[_extract(text, _ACTOR_ACTION_PATTERN, group=2)]


def extract_target(text: Column) -> Column:
    """Extract the intended receiver of a pass."""
    return _extract(text, r" throws to(?:ward)? (.+?)(?: for -?[0-9]|, [-a-z0-9]|\z)")


def extract_defender(text: Column) -> Column:
    """Extract the player credited with the tackle, sack, interception or fumble recovery."""
    return _extract(
        text,
        rf" by (?<=(?:stopped|behind the line|picked off|taken) by ){_NAME_PATTERN}",
    )


def extract_returner(text: Column) -> Column:
    """Extract the player who fielded a punt or a kickoff."""
    return F.coalesce(
        _extract(text, rf"fielded by {_NAME_PATTERN}"),
        _extract(text, r"kicks off, (.+?) brings it back"),
    )


def extract_yards(text: Column) -> Column:
    """Extract the yards gained, the punt or field goal distance, or the kickoff return yards."""
    return _extract(text, r"(-?[0-9]+) yards?").try_cast("int")


def _extract(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.trim(F.regexp_extract(text, f"(?s){pattern}", group)), F.lit(""))

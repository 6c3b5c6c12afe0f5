"""Offensive statistics per team and game, the source table for all reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import alias_columns
from playlake.functions.rounding import rounded_mean, rounded_ratio
from playlake.operators.copies import latest_plays
from playlake.schemas import TEAM_GAME_KEY, TEAM_GAME_STATS_SCHEMA

# Maps each team-game count to the boolean flag column it counts.
_COUNTS = {
    "successes": "is_success",
    "third_down_attempts": "is_third_down",
    "third_down_conv": "is_third_down_conversion",
    "big_plays": "is_big_play",
    "scoring_plays": "scoring",
}

# Maps each team-game rate to its (numerator, denominator) columns.
_RATES = {
    "yards_per_play": ("total_yards", "plays"),
    "success_rate": ("successes", "plays"),
    "third_down_pct": ("third_down_conv", "third_down_attempts"),
    "big_play_pct": ("big_plays", "plays"),
}


def tag_scrimmage_plays(
    plays: DataFrame,
    *,
    deduplicate: bool = False,
    exclude_types: Sequence[str] = (),
    big_play_yards: int = football.BIG_PLAY_YARDS,
) -> DataFrame:
    """Filter to plays with a down and a distance, and add outcome flags.

    When yards are null, the success flag is false, while the third-down conversion and big-play
    flags stay null. ``deduplicate`` keeps only the latest record for each play; ``exclude_types``
    filters out play types such as kicks, which often have a down too.
    """
    play_filter = football.is_scrimmage()
    if exclude_types:
        play_filter &= F.isnull("play_type") | ~football.has_type(*exclude_types)
    team_cols = alias_columns(
        {"team": "offense", "opponent": "defense", "is_home": "offense = home"}
    )
    play_cols = (
        "season",
        "week",
        *team_cols,
        "yards_gained",
        "ppa",
        "scoring",
        "down",
        "distance",
    )
    if deduplicate:
        scrimmage_plays = latest_plays(plays, *play_cols, where=play_filter).drop(
            "play_id"
        )
    else:
        scrimmage_plays = plays.where(play_filter).select("game_id", *play_cols)
    is_third_down = F.col("down") == 3
    return scrimmage_plays.withColumns(
        {
            "is_success": football.is_success(),
            "is_third_down": is_third_down,
            "is_third_down_conversion": is_third_down & football.gains_distance(),
            "is_big_play": football.is_big_play(big_play_yards),
        }
    )


def summarize_team_games(tagged_plays: DataFrame) -> DataFrame:
    """Aggregate tagged plays to one row per game and offense. Supports batch and streaming input.

    A count is null if its flag is null on every play. Plays with null yards still count toward the
    denominators. Rates are fractions rounded to three decimal places; mean PPA is rounded to four.
    """
    aggregates = {
        "plays": "count(*)",
        "total_yards": "sum(yards_gained)",
        **{name: f"sum(int({flag}))" for name, flag in _COUNTS.items()},
        "avg_ppa": rounded_mean("ppa", 4),
    }
    return (
        tagged_plays.groupBy(*TEAM_GAME_KEY)
        .agg(*alias_columns(aggregates))
        .withColumns(
            {
                name: rounded_ratio(*operands, places=3)
                for name, operands in _RATES.items()
            }
        )
        .select(*TEAM_GAME_STATS_SCHEMA)
    )


def compute_team_game_stats(
    plays: DataFrame,
    *,
    deduplicate: bool = False,
    exclude_types: Sequence[str] = (),
    teams: DataFrame | None = None,
    big_play_yards: int = football.BIG_PLAY_YARDS,
) -> DataFrame:
    """Compute offensive statistics per team and game.

    Plays are not deduplicated by default, so a game between two pulled teams has doubled counts
    and unchanged rates. See ``tag_scrimmage_plays`` for the options that change this. ``teams``
    limits the result to the offenses in its ``team`` column; it is joined after aggregation, when
    even a heavily skewed team has few rows.
    """
    tagged_plays = tag_scrimmage_plays(
        plays,
        deduplicate=deduplicate,
        exclude_types=exclude_types,
        big_play_yards=big_play_yards,
    )
    stats = summarize_team_games(tagged_plays)
    if teams is None:
        return stats
    return stats.join(teams.select("team").distinct(), "team").select(
        *TEAM_GAME_STATS_SCHEMA
    )

"""Validate that each play's state is consistent with the previous play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import alias_columns, all_not_null
from playlake.functions.football import has_type
from playlake.operators.copies import build_play_sequences
from playlake.schemas import PLAY_KEY

_REMAINING_YARDS_TO_GOAL = "bigint(yards_to_goal) - yards_gained"
_NEW_SERIES = "yards_gained >= distance"

# Expected state of the next play after a non-scoring rush, pass or sack.
_EXPECTED = {
    "yards_to_goal": _REMAINING_YARDS_TO_GOAL,
    "down": f"if({_NEW_SERIES}, 1, bigint(down) + 1)",
    "distance": f"if({_NEW_SERIES}, least(10, {_REMAINING_YARDS_TO_GOAL}), bigint(distance) - yards_gained)",
    "offense_score": "bigint(offense_score)",
    "defense_score": "bigint(defense_score)",
}


def find_state_discontinuities(plays: DataFrame) -> DataFrame:
    """Return one row per play and column where the ``found`` value differs from ``expected``.

    Only consecutive plays by the same offense are compared, and only after a non-scoring rush,
    pass or sack, because penalties, kicks and turnovers follow different rules.
    """
    is_checkable = (
        has_type("Rush", "Pass", "Sack")
        & ~F.col("scoring")
        & all_not_null("down", "distance", "yards_to_goal", "yards_gained")
    )
    expected_next_state = F.struct(
        "play_id", "play_number", "offense", *alias_columns(_EXPECTED)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("before.play_id").alias("previous_play_id"),
            F.col("before")[name].alias("expected"),
            F.col(name).cast("bigint").alias("found"),
        )
        for name in _EXPECTED
    ]
    return (
        build_play_sequences(
            plays,
            "drive_id",
            "play_number",
            "offense",
            *_EXPECTED,
            F.when(is_checkable, expected_next_state).alias("leaves"),
            where=all_not_null("drive_id", "play_number"),
            within=["drive_id"],
            order=["play_number"],
        )
        .neighbours("leaves", before=-1)
        .rows()
        .where("offense = before.offense AND play_number = before.play_number + 1L")
        .select(*PLAY_KEY, F.inline(F.array(*comparisons)))
        .where("found <> expected")
    )

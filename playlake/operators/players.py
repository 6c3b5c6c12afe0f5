"""Player statistics from deduplicated plays, with names parsed from the play descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import football, play_text
from playlake.functions.columns import alias_columns
from playlake.operators.copies import latest_plays
from playlake.schemas import PLAY_KEY, WEEK_KEY

_PASS_ACTIONS = ("completion", "incompletion", "interception")

# Maps each box score stat to the player's role, the qualifying actions and the column to sum
# (None counts the plays).
BOX_SCORE = {
    "pass_attempts": ("actor", _PASS_ACTIONS, None),
    "completions": ("actor", ("completion",), None),
    "passing_yards": ("actor", ("completion",), "yards"),
    "passing_touchdowns": ("actor", ("completion",), "scores"),
    "interceptions_thrown": ("actor", ("interception",), None),
    "sacks_taken": ("actor", ("sack",), None),
    "sack_yards": ("actor", ("sack",), "yards"),
    "targets": ("target", _PASS_ACTIONS, None),
    "receptions": ("target", ("completion",), None),
    "receiving_yards": ("target", ("completion",), "yards"),
    "receiving_touchdowns": ("target", ("completion",), "scores"),
    "carries": ("actor", ("rush",), None),
    "rushing_yards": ("actor", ("rush",), "yards"),
    "rushing_touchdowns": ("actor", ("rush",), "scores"),
    "fumbles_lost": ("actor", ("fumble",), None),
    "field_goal_attempts": ("actor", ("field_goal",), None),
    "field_goals_made": ("actor", ("field_goal",), "scores"),
    "extra_point_attempts": ("actor", ("extra_point", "missed_extra_point"), None),
    "extra_points_made": ("actor", ("extra_point",), None),
    "punts": ("actor", ("punt",), None),
    "punt_yards": ("actor", ("punt",), "yards"),
    "kickoffs": ("actor", ("kickoff",), None),
    "kick_returns": ("returner", ("kickoff",), None),
    "kick_return_yards": ("returner", ("kickoff",), "yards"),
    "punts_fielded": ("returner", ("punt",), None),
    "tackles": ("defender", ("rush", "completion", "sack"), None),
    "sacks": ("defender", ("sack",), None),
    "interceptions": ("defender", ("interception",), None),
    "fumbles_recovered": ("defender", ("fumble",), None),
}

# Weight of each per-attempt stat in the college football passing efficiency formula.
PASSER_WEIGHTS = {
    "completions": 100,
    "passing_yards": 8.4,
    "passing_touchdowns": 330,
    "interceptions_thrown": -200,
}

_CARRY_PHRASE = " carries for "


def extract_player_credits(plays: DataFrame) -> DataFrame:
    """Return one row per player named in a play description, with their ``team`` and ``role``.

    Rows also include the play's ``action``, ``yards`` and ``scores`` (1 or 0). Yards come from
    ``yards_gained``, falling back to the text when it is null; kick yards always come from the
    text. When the text only describes a generic advance, the play type distinguishes a rush from
    a pass, and such a pass has no receiver.
    """
    text = F.col("account")
    parsed_action = F.col("told")
    parsed_plays = latest_plays(
        plays,
        *WEEK_KEY,
        "offense",
        "defense",
        "yards_gained",
        "scoring",
        F.lower(F.trim("play_type")).alias("kind"),
        play_text.clean_play_text().alias("account"),
        where=F.isnotnull("play_text"),
    ).withColumn("told", play_text.action(text))
    parsed_yards = play_text.extract_yards(text)
    is_kick = parsed_action.isin("punt", "kickoff", "field_goal")
    yards = F.zeroifnull(
        F.when(is_kick, parsed_yards).otherwise(
            F.coalesce("yards_gained", parsed_yards)
        )
    )
    action = (
        F.when(
            (parsed_action == "throw") & text.contains(", picked off"), "interception"
        )
        .when(parsed_action == "throw", "incompletion")
        .when(parsed_action != "advance", parsed_action)
        .when(F.col("kind") == "rush", "rush")
        .when((F.col("kind") == "pass") & (F.col("yards") != 0), "completion")
        .when(F.col("kind") == "pass", "incompletion")
    )
    scoring_flag = F.coalesce("scoring", text.rlike(r", (touchdown|good)\b")).cast(
        "int"
    )

    def build_credit(role: str, player: Column, team_col: str) -> Column:
        return F.struct(
            *alias_columns(
                {"role": F.lit(role), "player": player, "team": F.col(team_col)}
            )
        )

    player_credits = F.array(
        build_credit("actor", play_text.extract_actor(text), "offense"),
        build_credit(
            "target", F.when(~is_kick, play_text.extract_target(text)), "offense"
        ),
        build_credit(
            "defender", F.when(~is_kick, play_text.extract_defender(text)), "defense"
        ),
        build_credit(
            "returner", F.when(is_kick, play_text.extract_returner(text)), "defense"
        ),
    )
    return (
        parsed_plays.withColumn("yards", yards)
        .withColumns({"action": action, "scores": scoring_flag})
        .select(
            *PLAY_KEY, *WEEK_KEY, F.inline(player_credits), "action", "yards", "scores"
        )
        .where(F.isnotnull("player"))
    )


def compute_box_scores(plays: DataFrame) -> DataFrame:
    """Compute passing, receiving, rushing, kicking, return and defensive stats per player-game."""
    aggregates = _box_score_aggregates(*BOX_SCORE)
    aggregates["longest_field_goal"] = (
        "max(if(action = 'field_goal' AND scores = 1, yards, NULL))"
    )
    return (
        extract_player_credits(plays)
        .groupBy("game_id", *WEEK_KEY, "team", "player")
        .agg(*alias_columns(aggregates))
    )


def compute_passer_ratings(plays: DataFrame) -> DataFrame:
    """Compute each passer's season totals and passing efficiency rating (about 130 is average)."""
    weighted_sum = " + ".join(
        f"{weight}D * {stat}" for stat, weight in PASSER_WEIGHTS.items()
    )
    return (
        extract_player_credits(plays)
        .where((F.col("role") == "actor") & F.col("action").isin(*_PASS_ACTIONS))
        .groupBy("season", "team", "player")
        .agg(
            F.count_distinct("game_id").alias("games"),
            *alias_columns(_box_score_aggregates("pass_attempts", *PASSER_WEIGHTS)),
        )
        .withColumn("rating", F.expr(f"({weighted_sum}) / pass_attempts"))
    )


def _box_score_aggregates(*stat_names: str) -> dict[str, str]:
    """Build SQL aggregates over ``extract_player_credits`` rows for the given box score stats."""

    def build_sum_sql(
        role: str, actions: tuple[str, ...], value_col: str | None
    ) -> str:
        condition = f"role = '{role}' AND action IN ({', '.join(map(repr, actions))})"
        return f"sum(if({condition}, {value_col or 1}, 0))"

    return {name: build_sum_sql(*BOX_SCORE[name]) for name in stat_names}


def rank_rushing_leaders(plays: DataFrame, top_n: int = 25) -> DataFrame:
    """Return each season's ``top_n`` rushers by yards, including ties at the cutoff."""
    player = F.trim(F.substring_index("play_text", _CARRY_PHRASE, 1))
    is_carry = football.has_type("Rush") & F.col("play_text").contains(_CARRY_PHRASE)
    rushers = (
        latest_plays(
            plays,
            "season",
            F.col("offense").alias("team"),
            player.alias("player"),
            football.yards_or_zero().alias("yards"),
            "scoring",
            where=F.isnotnull("offense") & is_carry & (player != ""),
        )
        .groupBy("season", "team", "player")
        .agg(
            F.count("*").alias("carries"),
            F.sum("yards").alias("yards"),
            F.count_if("scoring").alias("touchdowns"),
            F.count_distinct("game_id").alias("games"),
        )
    )
    # Spark applies the rank limit before the shuffle, so the window only sees each task's top rows.
    rank = F.rank().over(Window.partitionBy("season").orderBy(F.desc("yards")))
    return rushers.withColumn("yards_rank", rank).where(F.col("yards_rank") <= top_n)

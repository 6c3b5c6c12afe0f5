"""Game results, matchups and score progression."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import alias_columns, all_not_null
from playlake.operators.copies import latest_plays, build_play_sequences
from playlake.schemas import GAME_KEY

QUARTERS = (1, 2, 3, 4)


def game_results(plays: DataFrame, **extra_aggs: Column | str) -> DataFrame:
    """Return one row per game with the final score, winner (null for a tie) and extra aggregates.

    A side's points are its maximum score across all rows, so duplicates and scores that reset to 0
    do not affect the result. Games where either side has no score are dropped.
    """
    home = _max_score_sql("home")
    away = _max_score_sql("away")
    result_aggs = {
        "home_points": home,
        "away_points": away,
        "winner": f"CASE WHEN {home} > {away} THEN home WHEN {home} < {away} THEN away END",
        "overtime": "count_if(period > 4) > 0",
    }
    return (
        plays.where(all_not_null(*GAME_KEY))
        .where("home <> away")
        .groupBy(*GAME_KEY)
        .agg(*alias_columns({**result_aggs, **extra_aggs}))
        .where(all_not_null("home_points", "away_points"))
    )


def _max_score_sql(side: str) -> str:
    """Return a SQL aggregate for the maximum score of a game's ``home`` or ``away`` side."""
    return f"max({_score_sql(side)})"


def _score_sql(side: str) -> str:
    as_offense = f"if(offense = {side}, offense_score, NULL)"
    as_defense = f"if(defense = {side}, defense_score, NULL)"
    return f"greatest({as_offense}, {as_defense})"


def line_scores(plays: DataFrame) -> DataFrame:
    """Compute each side's points per quarter and in overtime, which sum to its final ``points``.

    Rows hold the pre-play score, so a quarter's last points may only appear on the first row of
    the next quarter. The end-of-quarter score is the maximum up to and including that row.
    """

    def quarter_end_score_sql(side: str, quarter: int) -> str:
        is_valid = f"isnotnull(drive_number) AND isnotnull(play_number) AND isnotnull({_score_sql(side)})"
        first_play = f"min((drive_number, play_number, {_score_sql(side)} AS score))"
        return f"""greatest(
            {_max_score_sql(side)} FILTER (WHERE period <= {quarter}),
            {first_play} FILTER (WHERE period = {quarter + 1} AND {is_valid}).score)"""

    quarter_end_scores = {
        f"{side}_after_{quarter}": quarter_end_score_sql(side, quarter)
        for side in ("home", "away")
        for quarter in QUARTERS
    }

    def build_line_score(side: str, other_side: str) -> Column:
        final_score = f"bigint({side}_points)"
        *earlier_scores, regulation_score = (
            f"coalesce({side}_after_{quarter}, 0L)" for quarter in QUARTERS
        )
        running_scores = (
            "0",
            *earlier_scores,
            f"if(overtime, {regulation_score}, {final_score})",
            final_score,
        )
        periods = (*(f"quarter_{quarter}" for quarter in QUARTERS), "overtime_points")
        points = (f"{after} - {before}" for before, after in pairwise(running_scores))
        team_cols = {
            "team": side,
            "opponent": other_side,
            "is_home": F.lit(side == "home"),
        }
        return F.struct(
            *alias_columns(
                team_cols
                | dict(zip(periods, points, strict=True))
                | {"points": final_score}
            )
        )

    line_scores = F.array(
        build_line_score("home", "away"), build_line_score("away", "home")
    )
    return game_results(plays, **quarter_end_scores).select(
        "game_id", "season", "week", F.inline(line_scores)
    )


def explode_game_sides(games: DataFrame) -> DataFrame:
    """Explode each ``game_results`` row into two rows, one per ``team``.

    Adds the team's ``opponent``, ``points_for`` and ``points_against``, and the ``won`` and
    ``lost`` flags.
    """

    def build_side(side: str, other_side: str) -> Column:
        fields = {
            "team": side,
            "opponent": other_side,
            "points_for": f"{side}_points",
            "points_against": f"{other_side}_points",
            "won": f"{side}_points > {other_side}_points",
            "lost": f"{side}_points < {other_side}_points",
        }
        return F.struct(*alias_columns(fields))

    return games.select(
        "*", F.inline(F.array(build_side("home", "away"), build_side("away", "home")))
    )


def home_margin() -> Column:
    """Return the home point margin for a ``game_results`` row; negative for a loss."""
    return F.col("home_points").cast("bigint") - F.col("away_points")


def home_edge(value: Column) -> Column:
    """Return a per-game aggregate: home mean minus away mean of ``value`` on scrimmage plays."""

    def mean(side: str) -> Column:
        return F.avg(
            F.when(football.is_scrimmage() & (F.col("offense") == F.col(side)), value)
        )

    return mean("home") - mean("away")


def compute_matchup_edges(plays: DataFrame) -> DataFrame:
    """Compare each offense with its opponent's per game on yards per play and turnovers."""
    offense_stats = (
        latest_plays(
            plays,
            F.col("offense").alias("team"),
            F.col("defense").alias("opponent"),
            football.yards_or_zero().alias("yards"),
            football.is_turnover().alias("is_turnover"),
            where=football.is_scrimmage() & (F.col("offense") != F.col("defense")),
        )
        .groupBy("game_id", "team", "opponent")
        .agg(
            F.count("*").alias("plays"),
            F.sum("yards").alias("yards"),
            F.count_if("is_turnover").alias("turnovers"),
        )
    )
    # Each window partition has at most two rows, one per offense in the matchup.
    team_pair = F.sort_array(F.array("team", "opponent"))
    matchup_window = Window.partitionBy("game_id", team_pair).orderBy("team")
    opponent_cols = {
        f"opp_{metric}": F.coalesce(
            F.lag(metric).over(matchup_window), F.lead(metric).over(matchup_window)
        )
        for metric in ("plays", "yards", "turnovers")
    }
    return offense_stats.withColumns(opponent_cols).withColumns(
        {
            "ypp_edge": F.col("yards") / F.col("plays")
            - F.col("opp_yards") / F.col("opp_plays"),
            "turnover_margin": F.col("opp_turnovers") - F.col("turnovers"),
        }
    )


def compute_margin_correlations(plays: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each metric's edge and point margin, per season."""
    # Each metric is the mean of its expression over an offense's scrimmage plays.
    metrics = {
        "yards_per_play": F.col("yards_gained"),
        "big_play_pct": football.is_big_play().cast("int"),
        "third_down_pct": F.when(
            F.col("down") == 3, football.gains_distance().cast("int")
        ),
        "avg_ppa": F.col("ppa"),
    }
    edge = F.col("edge")
    margin = F.when(edge.isNotNull(), F.col("margin"))
    # Use a tolerance, since mathematically equal edges can differ by floating-point error.
    has_variance = (F.max(edge) - F.min(edge) > 1e-12) & (F.max(margin) > F.min(margin))
    pearson = F.try_divide(
        F.covar_pop(edge, margin), F.stddev_pop(edge) * F.stddev_pop(margin)
    )
    return (
        game_results(
            plays, **{name: home_edge(value) for name, value in metrics.items()}
        )
        .withColumn("margin", home_margin())
        .unpivot(["season", "margin"], list(metrics), "metric", "edge")
        .groupBy("season", "metric")
        .agg(
            F.count(edge).alias("games"),
            F.when(has_variance, pearson).alias("correlation"),
        )
    )


def lead_changes(plays: DataFrame) -> DataFrame:
    """Compute the lead change count, each side's largest lead and the comeback size per game."""
    offense_lead = football.offense_lead()
    score_sequences = build_play_sequences(
        plays,
        "drive_number",
        "play_number",
        F.when(football.offense_is_home(), offense_lead)
        .otherwise(-offense_lead)
        .alias("home_lead"),
        (offense_lead == 0).alias("is_tied"),
        where=_is_on_scoreboard(),
        # Partition tied scores separately so each lead is compared with the previous nonzero lead.
        within=["is_tied"],
        order=["drive_number", "play_number"],
    )
    home_lead = F.col("home_lead")
    last_lead = F.max_by(home_lead, F.struct("drive_number", "play_number", "play_id"))
    max_home_lead = F.greatest(F.max(home_lead), F.lit(0))
    max_away_lead = F.greatest(F.max(-home_lead), F.lit(0))
    return (
        score_sequences.neighbours(home_lead > 0, home_led=-1)
        .rows()
        .groupBy("game_id")
        .agg(
            F.count_if(F.col("home_led") != (home_lead > 0)).alias("lead_changes"),
            max_home_lead.alias("largest_home_lead"),
            max_away_lead.alias("largest_away_lead"),
            last_lead.alias("last_home_lead"),
            F.when(last_lead > 0, max_away_lead)
            .when(last_lead < 0, max_home_lead)
            .alias("comeback"),
        )
    )


def build_scoreboard(plays: DataFrame) -> DataFrame:
    """Return each game's state as of its last known play. Supports batch and streaming input."""
    is_home = football.offense_is_home()
    offense_score = F.col("offense_score")
    defense_score = F.col("defense_score")
    game_state = F.struct(
        "home",
        "away",
        F.when(is_home, offense_score).otherwise(defense_score).alias("home_score"),
        F.when(is_home, defense_score).otherwise(offense_score).alias("away_score"),
        F.col("offense").alias("possession"),
        "drive_number",
        "play_number",
        "period",
        football.seconds_left_in_period().alias("seconds_left"),
        "season",
        "week",
        "record_id",
    )
    play_order = F.struct("drive_number", "play_number", "record_id")
    return (
        plays.where(F.isnotnull("game_id") & _is_on_scoreboard())
        .groupBy("game_id")
        .agg(F.max_by(game_state, play_order).alias("board"))
        .select("game_id", "board.*")
    )


def _is_on_scoreboard() -> Column:
    """Check that a play has a drive number, a play number and scores for both sides."""
    return all_not_null("drive_number", "play_number") & football.has_home_away_scores()

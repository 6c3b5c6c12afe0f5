"""Team metrics within and across seasons, computed from deduplicated plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import alias_columns, rollup_level, fraction_where
from playlake.functions.rounding import rounded_ratio
from playlake.operators.copies import latest_plays
from playlake.operators.order_stats import with_rank
from playlake.operators.sequences import OrderedGroups
from playlake.operators.skew import broadcast_if_small, find_crowded
from playlake.schemas import WEEK_KEY
from playlake.sources import storage

ROLLING_WINDOW_GAMES = 5


def summarize_season_defense(plays: DataFrame) -> DataFrame:
    """Aggregate defensive metrics by team and season, pooled over all scrimmage plays."""
    is_third_down = F.col("down") == 3
    conversions = F.count_if(is_third_down & football.gains_distance())
    defense_plays = latest_plays(
        plays,
        F.col("defense").alias("team"),
        "season",
        "down",
        "distance",
        "yards_gained",
        "ppa",
        football.is_turnover().alias("is_turnover"),
        where=football.is_scrimmage() & F.isnotnull("defense"),
    )
    return defense_plays.groupBy("team", "season").agg(
        F.count_distinct("game_id").alias("games"),
        F.count("*").alias("plays"),
        F.avg(football.yards_or_zero()).alias("yards_per_play"),
        fraction_where(football.is_success()).alias("success_rate"),
        F.try_divide(conversions, F.count_if(is_third_down)).alias("third_down_pct"),
        F.count_if(football.is_big_play()).alias("big_plays"),
        F.count_if("is_turnover").alias("takeaways"),
        F.avg("ppa").alias("avg_ppa"),
    )


def compute_conference_rollup(plays: DataFrame) -> DataFrame:
    """Roll up offensive totals by team, with conference and season subtotals and a grand total."""
    rollup_cols = ["season", "conference", "team"]
    # Pre-aggregate by game because rollup expands each input row once per level.
    game_totals = (
        latest_plays(
            plays,
            "season",
            F.col("offense_conference").alias("conference"),
            F.col("offense").alias("team"),
            football.yards_or_zero().alias("yards"),
            "ppa",
            where=football.is_scrimmage(),
        )
        .groupBy(*rollup_cols, "game_id")
        .agg(
            *_play_and_yard_aggregates(),
            F.sum("ppa").alias("ppa"),
            F.count("ppa").alias("with_ppa"),
        )
    )
    metrics = {
        "games": F.count_distinct("game_id"),
        "plays": F.sum("plays"),
        "total_yards": F.sum("yards"),
        "yards_per_play": F.sum("yards") / F.sum("plays"),
        "avg_ppa": F.try_divide(F.sum("ppa"), F.sum("with_ppa")),
    }
    return (
        game_totals.rollup(*rollup_cols)
        .agg(
            rollup_level("team", "conference", "season", "all").alias("level"),
            *alias_columns(metrics),
        )
        .select("level", *rollup_cols, *metrics)
    )


def compute_rolling_form(plays: DataFrame) -> DataFrame:
    """Compute each offense's single-game, rolling five-game and season-to-date yards per play."""
    group_cols = ["team", "season"]
    order_cols = ["week", "game_id"]
    game_totals = storage.checkpoint(
        _select_offense_plays(plays, "week")
        .groupBy(*group_cols, *order_cols)
        .agg(*_play_and_yard_aggregates())
    )

    def rolling_sum(cumulative_col: str) -> Column:
        return F.col(cumulative_col) - F.zeroifnull(f"before_form.{cumulative_col}")

    return (
        OrderedGroups.of(
            game_totals, group_cols, order_cols, find_crowded(game_totals, group_cols)
        )
        .running(
            game_no=F.lit(1), yards_so_far=F.col("yards"), plays_so_far=F.col("plays")
        )
        .neighbours(
            F.struct("yards_so_far", "plays_so_far"), before_form=-ROLLING_WINDOW_GAMES
        )
        .rows()
        .select(
            *group_cols,
            *order_cols,
            F.col("game_no").cast("int"),
            "plays",
            (F.col("yards") / F.col("plays")).alias("game_ypp"),
            (rolling_sum("yards_so_far") / rolling_sum("plays_so_far")).alias(
                "last5_ypp"
            ),
            (F.col("yards_so_far") / F.col("plays_so_far")).alias("season_ypp"),
        )
    )


def compute_year_over_year(plays: DataFrame) -> DataFrame:
    """Compute year-over-year changes in offensive metrics; null after a season without plays."""
    season_window = Window.partitionBy("team").orderBy("season")
    is_consecutive = F.lag("season").over(season_window) + 1 == F.col("season")

    def yoy_change(metric: str) -> Column:
        return F.when(is_consecutive, F.col(metric) - F.lag(metric).over(season_window))

    return (
        _select_offense_plays(plays, football.is_success().alias("is_success"))
        .groupBy("team", "season")
        .agg(
            F.count("*").alias("plays"),
            F.avg("yards").alias("yards_per_play"),
            fraction_where(F.col("is_success")).alias("success_rate"),
        )
        .withColumns(
            {
                "ypp_change": yoy_change("yards_per_play"),
                "success_change": yoy_change("success_rate"),
            }
        )
    )


def compute_season_to_date_ranks(plays: DataFrame) -> DataFrame:
    """Rank offenses each week by season-to-date yards per play, forward-filling bye weeks."""
    weekly_totals = storage.checkpoint(
        _select_offense_plays(plays, "week")
        .groupBy(*WEEK_KEY, "team")
        .agg(*_play_and_yard_aggregates())
    )
    calendar = weekly_totals.groupBy("season").agg(F.collect_set("week").alias("weeks"))
    week_window = Window.partitionBy("season", "team").orderBy("week")

    def is_in_effective_range(week: Column) -> Column:
        return (week >= F.col("since")) & (F.isnull("until") | (week < F.col("until")))

    season_to_date = (
        weekly_totals.select(
            "season",
            "team",
            F.col("week").alias("since"),
            F.lead("week").over(week_window).alias("until"),
            F.sum("plays").over(week_window).alias("plays"),
            F.sum("yards").over(week_window).alias("yards"),
        )
        .withColumn("yards_per_play", rounded_ratio("yards", "plays", 3))
        .join(broadcast_if_small(calendar), "season")
        .withColumn("week", F.explode(F.filter("weeks", is_in_effective_range)))
        .select(*WEEK_KEY, "team", "plays", "yards", "yards_per_play")
    )
    return with_rank(season_to_date, "ypp_rank", WEEK_KEY, F.col("yards_per_play"))


def _select_offense_plays(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Select deduplicated scrimmage plays with ``team``, ``season``, ``yards`` and ``columns``."""
    return latest_plays(
        plays,
        F.col("offense").alias("team"),
        "season",
        football.yards_or_zero().alias("yards"),
        *columns,
        where=football.is_scrimmage() & F.isnotnull("offense"),
    )


def _play_and_yard_aggregates() -> list[Column]:
    return [F.count("*").alias("plays"), F.sum("yards").alias("yards")]

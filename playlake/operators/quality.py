"""Data-quality checks of typed plays. Every row counts, copies included."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import football
from playlake.functions.columns import all_not_null, time_bucket
from playlake.operators.ingest import WEEKS
from playlake.operators.skew import find_crowded, look_up
from playlake.schemas import PLAY_KEY, SOURCE_COLUMNS, WEEK_KEY

_DAY_SECONDS = 24 * 3600
_BITMAP_BITS = 64


def compute_weekly_totals(processed: DataFrame) -> DataFrame:
    """Control totals per season and week. Select the ones wanted; the rest cost nothing."""
    return processed.groupBy(*WEEK_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(~football.has_play_key()).alias("rows_without_id"),
        F.count_distinct("game_id").alias("games"),
        F.sum("yards_gained").alias("total_yards"),
        F.max("wallclock").alias("last_wallclock"),
    )


def profile_processed_table(processed: DataFrame) -> DataFrame:
    """One row on a processed table: its volume, coverage, rejects, duplicates and null rate."""
    team_games = (
        processed.where(football.is_scrimmage())
        .select("game_id", *WEEK_KEY, "offense", "defense", football.offense_is_home())
        .distinct()
    )
    distinct_plays = processed.agg(F.count_distinct(*PLAY_KEY)).scalar()
    seasons = processed.groupBy("season").agg(
        F.count("*").alias("plays"),
        F.count_if(football.has_play_key()).alias("identified"),
        sum(map(F.count, SOURCE_COLUMNS)).alias("filled_cells"),
    )
    plays = F.zeroifnull(F.sum("plays"))
    identified = F.zeroifnull(F.sum("identified"))
    cells = plays * len(SOURCE_COLUMNS)
    return seasons.agg(
        plays.alias("total_plays"),
        team_games.agg(F.count("*")).scalar().alias("stat_rows"),
        F.lit(len(SOURCE_COLUMNS)).alias("schema_columns"),
        F.count("*").alias("seasons"),
        (plays - identified).alias("rejected_records"),
        (identified - distinct_plays).alias("duplicate_records"),
        F.try_divide(cells - F.sum("filled_cells"), cells).alias("null_rate"),
    )


def compute_null_rates(plays: DataFrame) -> DataFrame:
    """Nulls per play type and source field, which tells nulls by design from missing data."""
    filled = F.map_from_arrays(
        F.lit(list(SOURCE_COLUMNS)), F.array(*map(F.count, SOURCE_COLUMNS))
    )
    nulls = F.col("row_count") - F.col("filled_count")
    return (
        plays.groupBy("play_type")
        .agg(F.count("*").alias("row_count"), filled.alias("filled"))
        .select("*", F.explode("filled").alias("column_name", "filled_count"))
        .select(
            "play_type",
            "column_name",
            "row_count",
            nulls.alias("null_count"),
            (nulls / F.col("row_count")).alias("null_rate"),
        )
    )


def play_rules() -> dict[str, Column]:
    """Each rule of the data dictionary for plays, with the condition that breaks it."""

    def outside(column: str, low: int, high: int) -> Column:
        return ~F.col(column).between(low, high)

    is_kick = football.has_type("Punt", "Kickoff", "Extra Point")
    return {
        "game_id_null": F.isnull("game_id"),
        "play_id_null": F.isnull("play_id"),
        "down_range": ~football.has_regular_down(),
        "yardline_range": outside("yardline", 0, 100),
        "period_range": F.col("period") < 1,
        "week_range": outside("week", WEEKS[0], WEEKS[-1]),
        "clock_range": outside("clock.minutes", 0, 15)
        | outside("clock.seconds", 0, 59),
        "special_teams_down": is_kick & F.isnotnull("down"),
        "ppa_outside_scrimmage": F.isnotnull("ppa") & ~football.is_scrimmage(),
    }


def count_rule_violations(
    rows: DataFrame, rules: Mapping[str, Column], row_id: str
) -> DataFrame:
    """Per season and rule: how many rows break it, and the smallest ``row_id`` among them.

    All rules are checked in one pass. A condition that is null breaks nothing.
    """
    checks = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_broken).alias("violations"),
            F.min(F.when(is_broken, F.col(row_id))).alias(f"first_{row_id}"),
        )
        for rule, is_broken in rules.items()
    ]
    by_season = rows.groupBy("season").agg(F.array(*checks).alias("checks"))
    return by_season.select("season", F.inline("checks"))


def count_stats_violations(stats: DataFrame) -> DataFrame:
    """``rule_violations`` for team-game statistics, which are read several times.

    A game should have two rows, one for either offense, and only rates may be null.
    """
    keys = ("game_id", "team", "opponent", "is_home")
    totals = ("total_yards", "third_down_conv", "big_plays", "scoring_plays")
    rules = {
        **{f"{column}_null": F.isnull(column) for column in (*keys, *totals)},
        "own_opponent": F.expr("team = opponent"),
        "rows_per_game": F.expr("game_rows <> 2"),
    }
    sizes = stats.groupBy("game_id").agg(F.count("*").alias("game_rows"))
    sized = look_up(stats, sizes, ["game_id"], find_crowded(stats, ["game_id"]), "left")
    return count_rule_violations(sized, rules, "game_id")


def find_sequence_gaps(plays: DataFrame) -> DataFrame:
    """The runs of play numbers that are missing from each drive, below its greatest number.

    Numbers are folded into bitmaps of 64 at the scan. So a drive is shuffled as a single row, and
    even a drive id that is shared by millions of plays stays small enough for a window.
    """
    drive = ["game_id", "drive_number"]
    number = F.col("play_number")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), number % _BITMAP_BITS)
    pages = (
        plays.where(all_not_null(*drive) & (number >= 1))
        .groupBy(*drive, (number - number % _BITMAP_BITS).alias("page_start"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(_BITMAP_BITS - 1)),
        lambda offset: F.bit_get("bits", offset) == 1,
    )
    by_page = Window.partitionBy(*drive).orderBy("page_start")

    def gap_before(seen: Column, index: Column) -> Column:
        previous = F.coalesce(F.get("numbers", index - 1), "before_page")
        return F.struct(
            (previous + 1).alias("first_missing"), (seen - 1).alias("last_missing")
        )

    return (
        pages.repartition(*drive)
        .withColumn(
            "numbers", F.transform(offsets, lambda offset: F.col("page_start") + offset)
        )
        .withColumn(
            "before_page", F.lag(F.array_max("numbers"), default=0).over(by_page)
        )
        .select(*drive, F.inline(F.transform("numbers", gap_before)))
        .where("first_missing <= last_missing")
    )


def find_wallclock_outside_week(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Plays timed outside the week they are filed under, by that week and the one they fall in.

    The calendar is spread over its days, which turns the range lookup into an equi-join.
    """
    its_days = F.sequence(
        time_bucket("starts_at", _DAY_SECONDS), time_bucket("ends_at", _DAY_SECONDS)
    )
    days = (
        calendar.where("starts_at < ends_at")
        .withColumnsRenamed({"season": "actual_season", "week": "actual_week"})
        .withColumn("calendar_day", F.explode(its_days))
    )
    falls_in = F.expr(
        "day = calendar_day AND starts_at <= wallclock AND wallclock < ends_at"
    )
    return (
        plays.where(F.isnotnull("wallclock"))
        .withColumn("day", time_bucket("wallclock", _DAY_SECONDS))
        .join(days, falls_in, "left")
        .where("NOT (actual_season <=> season AND actual_week <=> week)")
        .groupBy(*WEEK_KEY, "actual_season", "actual_week")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("game_id").alias("games"),
            F.min("wallclock").alias("earliest"),
            F.max("wallclock").alias("latest"),
        )
    )


def find_team_name_mismatches(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Team names in plays that the team list lacks, each with the team that was probably meant.

    That is the team with the longest name that, ignoring case and outer spaces, equals the name
    or its first words. Each run of first words is looked up, so names are never compared in pairs.
    """
    roles = ["offense", "defense", "home", "away"]
    unknown = (
        plays.groupBy("game_id", *roles)
        .count()
        .select(
            "game_id",
            "count",
            F.explode(F.array_compact(F.array(*roles))).alias("name"),
        )
        .groupBy("name")
        .agg(
            F.sum("count").alias("mentions"), F.count_distinct("game_id").alias("games")
        )
        # An anti join would be pushed below the aggregation, onto rows that are skewed by name.
        .join(teams.select("team"), F.col("name") == F.col("team"), "left")
        .where(F.isnull("team"))
        .drop("team")
    )
    words = F.split(F.lower(F.trim("name")), " ")
    first_words = F.transform(
        words, lambda _, last: F.array_join(F.slice(words, 1, last + 1), " ")
    )
    preference = F.struct(F.isnull("team"), -F.length("folded"), "team")
    return (
        unknown.withColumn("folded", F.explode(first_words))
        .join(
            teams.select("team", F.lower(F.trim("team")).alias("folded")),
            "folded",
            "left",
        )
        .groupBy("name", "mentions", "games")
        .agg(F.min_by("team", preference).alias("suggested_team"))
    )

"""Football analysis of games, teams, drives, situations and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.operators import drives, games, players, situations, standings, teams
from playlake.sources.tables import read_plays, read_teams


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's final score and winner.

    The source does not provide results, so they are derived from play-level scores. Standings and
    ratings depend on them.
    """
    return games.game_results(read_plays(spark, data_dir))


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points by game and quarter.

    Shows slow starts and strong finishes. Period scores sum to the totals in ``game_results``.
    """
    return games.line_scores(read_plays(spark, data_dir))


def conference_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conference standings by season, with records, points and win streaks.

    Teams are ranked by conference wins, then fewest conference losses, then overall wins.
    Conference membership comes from the current teams table.
    """
    results = game_results(spark, data_dir)
    return standings.conference_standings(results, read_teams(spark, data_dir))


def pythagorean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and Pythagorean expected wins by team and season.

    Points predict the next season better than wins do, so a high ``luck`` value indicates a team
    that is likely to regress.
    """
    return standings.expected_wins(game_results(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record against each opponent across all seasons.

    Includes the latest meeting, for previews and tiebreakers. Each matchup appears once per team.
    """
    return standings.compute_head_to_head(game_results(spark, data_dir))


def game_matchup_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's offensive metrics with its opponent's in each game.

    The yards-per-play and turnover differentials help explain the result.
    """
    return games.compute_matchup_edges(read_plays(spark, data_dir))


def metric_margin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate offensive metrics with scoring margin by season.

    Uses the Pearson correlation across games between the home team's differential and its margin.
    """
    return games.compute_margin_correlations(read_plays(spark, data_dir))


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead changes, largest leads and comeback size for each game.

    ``comeback`` is the largest lead held by the team that trailed at the end.
    """
    return games.lead_changes(read_plays(spark, data_dir))


def team_season_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defensive metrics by team and season.

    Complements the offensive reports. Rates are pooled over all of a defense's plays.
    """
    return teams.summarize_season_defense(read_plays(spark, data_dir))


def conference_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offensive totals by team, with subtotals by conference and season.

    ``level`` distinguishes subtotals from team rows, and league totals from guest team totals.
    """
    return teams.compute_conference_rollup(read_plays(spark, data_dir))


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offense's rolling five-game and season-to-date yards per play.

    One row per team and game. Both windows reset each season.
    """
    return teams.compute_rolling_form(read_plays(spark, data_dir))


def team_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year changes in each team's offensive metrics.

    Changes are null unless the team also played in the immediately preceding season.
    """
    return teams.compute_year_over_year(read_plays(spark, data_dir))


def season_to_date_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offenses after each week by season-to-date yards per play.

    Rankings are point-in-time: totals are forward-filled through bye weeks, and later weeks do not
    affect earlier rows.
    """
    return teams.compute_season_to_date_ranks(read_plays(spark, data_dir))


def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drive's offense, starting field position, yardage and outcome.

    Drives are the grain for analyzing possessions, field position and scoring efficiency.
    """
    return drives.drive_summaries(read_plays(spark, data_dir))


def red_zone_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offense's scoring rate in the red zone (within 20 yards of the goal line).

    A drive that reaches the red zone counts as one trip, regardless of its play count.
    """
    return drives.red_zone_efficiency(read_plays(spark, data_dir))


def points_off_turnovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points scored on drives following takeaways, by team and season.

    Measures how well an offense converts takeaways into points. Touchdowns count as seven points.
    """
    return drives.points_off_turnovers(read_plays(spark, data_dir))


def offensive_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offense's game-clock seconds between plays.

    Tempo puts totals in context: a faster offense gains more yards at the same per-play efficiency.
    """
    return drives.offensive_tempo(read_plays(spark, data_dir))


def frequent_play_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent play type sequences within drives and the scoring rate of those drives.

    Sequences are two to four plays long, with a minimum support of 1% of drives.
    """
    return drives.find_frequent_sequences(read_plays(spark, data_dir))


def drive_scoring_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a drive ends in a score from each state.

    A state is a down, a distance bucket and a ten-yard field zone. Using the observed transitions
    lets estimates for rare states draw on data from common ones.
    """
    return drives.compute_scoring_probabilities(read_plays(spark, data_dir))


def down_distance_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league-wide efficiency by down and distance.

    Provides the baseline for evaluating a team's situational performance.
    """
    return situations.compute_down_distance_efficiency(read_plays(spark, data_dir))


def fourth_down_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's fourth-down attempts with the league baseline.

    ``attempts`` above ``expected_attempts`` indicates aggressive coaching, not short distances.
    """
    return situations.summarize_fourth_down_decisions(read_plays(spark, data_dir))


def field_goal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's field goals by season with the league baseline for the same zones.

    Raw accuracy penalizes teams that attempt long kicks; ``made`` minus ``expected_made`` adjusts
    for distance.
    """
    return situations.compute_field_goal_accuracy(read_plays(spark, data_dir))


def garbage_time_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offense's efficiency in competitive play and in garbage time.

    The ``open`` (competitive) phase is more representative, since teams ease off in blowouts.
    """
    return situations.compute_garbage_time_splits(read_plays(spark, data_dir))


def rush_pass_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offense's rushing and passing splits when leading, tied and trailing.

    Trailing teams pass more, so tendencies are only comparable within the same score state.
    """
    return situations.compute_rush_pass_splits(read_plays(spark, data_dir))


def rushing_leaders_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top 25 rushers, with names parsed from play descriptions.

    The source has no player fields. Rushers are ranked by yards, including ties at the cutoff.
    """
    return players.rank_rushing_leaders(read_plays(spark, data_dir))


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passing, receiving, rushing, kicking and defensive stats by player and game.

    Players are identified only by name in play descriptions, so same-name teammates share a row.
    """
    return players.compute_box_scores(read_plays(spark, data_dir))


def passer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passer's season stats and rating, with names parsed from play descriptions.

    No minimum attempt threshold is applied; filter on ``pass_attempts`` before ranking.
    """
    return players.compute_passer_ratings(read_plays(spark, data_dir))

-- The six reports as one long table.
SELECT 1 AS report, *
FROM (SELECT team, season, COLUMNS(* EXCLUDE (team, season))::DOUBLE FROM ({team_season_offense}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (team, season))))
UNION ALL BY NAME
SELECT 2 AS report, *
FROM (SELECT season, COLUMNS(* EXCLUDE (season))::DOUBLE FROM ({season_offense_trends}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (season))))
UNION ALL BY NAME
SELECT 3 AS report, *
FROM (
    SELECT team, opponent, season, week, COLUMNS(* EXCLUDE (team, opponent, season, week))::DOUBLE
    FROM ({top_single_games}))
    UNPIVOT INCLUDE NULLS (
        metric_value FOR metric IN (COLUMNS(* EXCLUDE (team, opponent, season, week))))
UNION ALL BY NAME
SELECT 4 AS report, *
FROM (SELECT team, COLUMNS(* EXCLUDE (team))::DOUBLE FROM ({third_down_by_team}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (team))))
UNION ALL BY NAME
SELECT 5 AS report, *
FROM (SELECT is_home, COLUMNS(* EXCLUDE (is_home))::DOUBLE FROM ({home_away_splits}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (is_home))))
UNION ALL BY NAME
SELECT 6 AS report, *
FROM (SELECT team, season, COLUMNS(* EXCLUDE (team, season))::DOUBLE FROM ({big_play_leaders}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (team, season))))

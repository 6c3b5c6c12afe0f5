WITH stored AS (FROM team_games)
SELECT scope, report, team, opponent, season, week, is_home, metric, metric_value
FROM (
    (WITH team_games AS (FROM stored) SELECT 'all' AS scope, * FROM ({shared/all_reports}))
    UNION ALL
    (WITH team_games AS (FROM stored WHERE team = 'Touring Select') SELECT 'team', *
        FROM ({shared/all_reports}))
    UNION ALL
    (WITH team_games AS (FROM stored WHERE season = 2024) SELECT 'season', *
        FROM ({shared/all_reports})))

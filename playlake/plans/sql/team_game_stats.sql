SELECT * FROM team_games ORDER BY season, week, team NULLS FIRST

SELECT team, opponent, season, week, yards_per_play, total_yards, plays, avg_ppa
FROM team_games
ORDER BY yards_per_play DESC NULLS LAST, season, week,
    team NULLS FIRST, opponent NULLS FIRST, game_id NULLS FIRST, is_home NULLS FIRST
LIMIT 10

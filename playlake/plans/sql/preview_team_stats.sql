SELECT *, count(*) OVER () AS total_rows
FROM team_games
WHERE team = 'Touring Select' AND season = 2024
ORDER BY week, game_id NULLS FIRST, opponent NULLS FIRST, is_home NULLS FIRST
LIMIT 10

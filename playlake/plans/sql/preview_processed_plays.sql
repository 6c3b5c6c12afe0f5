SELECT * EXCLUDE (record_id, pulled_team, landed_at), count(*) OVER () AS total_rows
FROM plays
WHERE season = 2024 AND week = 1
ORDER BY record_id
LIMIT 10

SELECT season, week, count(*) AS row_count, count(DISTINCT game_id) AS games,
    sum(yards_gained)::BIGINT AS total_yards
FROM converted_plays
WHERE season = 2024 OR landed_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
GROUP BY ALL

SELECT season, week, count(*) AS row_count,
    count(*) FILTER (game_id IS NULL OR play_id IS NULL) AS rows_without_id,
    sum(yards_gained)::BIGINT AS total_yards, max(wallclock) AS last_wallclock
FROM converted_plays
GROUP BY ALL

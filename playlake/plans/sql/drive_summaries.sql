SELECT DISTINCT game_id, drive_id,
    first_value(season) OVER drive AS season,
    first_value(offense) OVER drive AS team,
    first_value(period) OVER drive AS start_period,
    first_value(yards_to_goal) OVER drive AS start_yards_to_goal,
    last_value(play_type) OVER drive AS last_play_type,
    count(*) OVER drive AS plays,
    (sum(coalesce(yards_gained, 0)) OVER drive)::BIGINT AS yards,
    count(*) FILTER (yards_gained >= distance) OVER drive AS first_downs,
    coalesce(bool_or(scoring) OVER drive, false) AS scored
FROM latest_plays
WHERE drive_id IS NOT NULL AND down IS NOT NULL AND distance IS NOT NULL
WINDOW drive AS (
    PARTITION BY game_id, drive_id ORDER BY play_number NULLS FIRST, play_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)

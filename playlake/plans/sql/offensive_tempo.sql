SELECT offense AS team, season, count(*) AS intervals, avg(fall) AS avg_seconds,
    median(fall::DOUBLE) AS median_seconds
FROM (
    SELECT *, 60 * clock.minutes::BIGINT + clock.seconds AS time_left,
        lag(time_left) OVER drive - time_left AS fall
    FROM latest_plays
    WHERE drive_id IS NOT NULL AND play_number IS NOT NULL AND offense IS NOT NULL
        AND down IS NOT NULL AND distance IS NOT NULL
    WINDOW drive AS (PARTITION BY game_id, drive_id, season, offense ORDER BY play_number, play_id)
    QUALIFY play_number::BIGINT - lag(play_number) OVER drive = 1
        AND period = lag(period) OVER drive)
WHERE fall BETWEEN 1 AND 60
GROUP BY ALL

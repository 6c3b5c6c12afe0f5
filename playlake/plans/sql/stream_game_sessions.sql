WITH marked AS (
    SELECT *, epoch_us(wallclock) - lag(epoch_us(wallclock))
        OVER (PARTITION BY game_id ORDER BY wallclock) AS pause
    FROM plays
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND wallclock IS NOT NULL)
SELECT game_id, min(wallclock) AS first_play_at, max(wallclock) AS last_play_at,
    count(DISTINCT play_id) AS plays
FROM (
    SELECT *, count(*) FILTER (pause > 900000000) OVER (PARTITION BY game_id ORDER BY wallclock)
        AS session_no
    FROM marked)
GROUP BY game_id, session_no

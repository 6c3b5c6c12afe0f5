SELECT to_timestamp(start) AS window_start, to_timestamp(start + 3600) AS window_end,
    count(DISTINCT game_id) AS games,
    count(DISTINCT (game_id, play_id)) AS plays,
    count(DISTINCT (game_id, play_id)) FILTER (scoring) AS scoring_plays,
    count(DISTINCT (game_id, play_id)) FILTER (yards_gained >= 20) AS big_plays
FROM (SELECT *, (floor(epoch(wallclock) / 900) - back) * 900 AS start
    FROM plays, range(4) steps(back))
WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND wallclock IS NOT NULL
GROUP BY start

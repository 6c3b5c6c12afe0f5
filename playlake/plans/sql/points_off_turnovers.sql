WITH used AS (
    SELECT *, if(period > 4, period, (period + 1) // 2) AS half
    FROM latest_plays
    WHERE drive_number IS NOT NULL AND offense IS NOT NULL AND defense IS NOT NULL),
takeaways AS (
    SELECT game_id, season, defense AS team, drive_number::BIGINT + 1 AS drive_number,
        max(half) AS taken_in
    FROM used
    WHERE play_type IN ('Interception', 'Fumble')
    GROUP BY ALL),
scores AS (
    SELECT game_id, season, offense AS team, drive_number, min(half) AS scored_in,
        max(if(play_type = 'Field Goal', 3, 7)) AS scored
    FROM used
    WHERE scoring AND play_type IN ('Rush', 'Pass', 'Field Goal')
    GROUP BY ALL)
SELECT team, season, count(*) AS takeaways,
    count(*) FILTER (worth = 7) AS touchdowns,
    count(*) FILTER (worth = 3) AS field_goals,
    sum(worth)::BIGINT AS points,
    avg(worth) AS points_per_takeaway
FROM (
    SELECT *, if(scored IS NULL OR scored_in > taken_in, 0, scored) AS worth
    FROM takeaways LEFT JOIN scores USING (game_id, season, team, drive_number))
GROUP BY ALL

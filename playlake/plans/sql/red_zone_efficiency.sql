SELECT team, season, count(*) AS trips,
    count(*) FILTER (touchdown) AS touchdowns,
    count(*) FILTER (field_goal AND NOT touchdown) AS field_goals,
    touchdowns / trips AS touchdown_rate, (touchdowns + field_goals) / trips AS score_rate
FROM (
    SELECT game_id, drive_id, season, offense AS team,
        count(*) FILTER (scoring AND play_type IN ('Rush', 'Pass')) > 0 AS touchdown,
        count(*) FILTER (scoring AND play_type = 'Field Goal') > 0 AS field_goal
    FROM latest_plays
    WHERE drive_id IS NOT NULL AND offense IS NOT NULL AND down IS NOT NULL AND distance IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(yards_to_goal BETWEEN 1 AND 20))
GROUP BY team, season

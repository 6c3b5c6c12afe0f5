SELECT offense AS team, season, count(*) AS fourth_downs,
    count(*) FILTER (play_type = 'Punt') AS punts,
    count(*) FILTER (play_type = 'Field Goal') AS field_goals,
    count(*) FILTER (went) AS attempts,
    count(*) FILTER (went AND yards_gained >= distance) AS conversions,
    sum(go_rate) AS expected_attempts
FROM (
    SELECT *, play_type NOT IN ('Punt', 'Field Goal') AS went,
        avg(went::INT) OVER (PARTITION BY least(distance, 10), yards_to_goal // 10) AS go_rate
    FROM latest_plays
    WHERE down = 4 AND offense IS NOT NULL AND distance >= 1 AND yards_to_goal BETWEEN 1 AND 99
        AND play_type IN ('Punt', 'Field Goal', 'Rush', 'Pass', 'Sack', 'Interception', 'Fumble'))
GROUP BY ALL

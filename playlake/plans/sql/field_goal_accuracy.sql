SELECT offense AS team, season, count(*) AS attempts, count(*) FILTER (scoring) AS made,
    sum(rate) AS expected_made, max(yards_to_goal + 17) FILTER (scoring) AS longest
FROM (
    SELECT *, avg(scoring::INT) OVER (PARTITION BY yards_to_goal // 10) AS rate
    FROM latest_plays
    WHERE play_type = 'Field Goal' AND yards_to_goal BETWEEN 1 AND 99
        AND offense IS NOT NULL AND scoring IS NOT NULL)
GROUP BY ALL

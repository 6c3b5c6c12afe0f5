SELECT offense AS team, season,
    CASE sign(offense_score::BIGINT - defense_score)
        WHEN 1 THEN 'leading' WHEN 0 THEN 'tied' WHEN -1 THEN 'trailing'
            ELSE 'unknown' END AS score_state,
    count(*) FILTER (play_type = 'Rush') AS rushes,
    count(*) FILTER (play_type <> 'Rush') AS passes,
    avg((play_type <> 'Rush')::INT) AS pass_rate,
    avg(yards_gained) FILTER (play_type = 'Rush') AS yards_per_rush,
    avg(yards_gained) FILTER (play_type <> 'Rush') AS yards_per_pass,
    avg(ppa) FILTER (play_type = 'Rush') AS ppa_per_rush,
    avg(ppa) FILTER (play_type <> 'Rush') AS ppa_per_pass
FROM latest_plays
WHERE offense IS NOT NULL AND down IS NOT NULL AND distance IS NOT NULL
    AND play_type IN ('Rush', 'Pass', 'Sack', 'Interception')
GROUP BY ALL

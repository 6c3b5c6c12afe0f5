SELECT season, down,
    CASE WHEN distance >= 11 THEN 'very_long' WHEN distance >= 7 THEN 'long'
        WHEN distance >= 4 THEN 'medium'
        ELSE 'short' END AS distance_band,
    count(*) AS plays, avg(yards_gained) AS avg_yards, median(yards_gained::DOUBLE) AS median_yards,
    avg(is_success::INT) AS success_rate, avg((yards_gained >= distance)::INT) AS conversion_rate,
    avg(ppa) AS avg_ppa
FROM latest_plays
WHERE down BETWEEN 1 AND 4 AND distance >= 1 AND yards_gained IS NOT NULL
GROUP BY ALL

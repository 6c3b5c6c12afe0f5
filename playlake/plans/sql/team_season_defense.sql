SELECT defense AS team, season, count(DISTINCT game_id) AS games, count(*) AS plays,
    avg(coalesce(yards_gained, 0)) AS yards_per_play,
    avg(is_success::INT) AS success_rate,
    avg(coalesce(yards_gained >= distance, false)::INT) FILTER (down = 3) AS third_down_pct,
    count(*) FILTER (yards_gained >= 20) AS big_plays,
    count(*) FILTER (play_type IN ('Interception', 'Fumble')) AS takeaways,
    avg(ppa) AS avg_ppa
FROM latest_plays
WHERE down IS NOT NULL AND distance IS NOT NULL AND defense IS NOT NULL
GROUP BY ALL

SELECT offense AS team, season,
    if((period = 2 AND gap > 38) OR (period = 3 AND gap > 28) OR (period = 4 AND gap > 22),
        'decided', 'open') AS phase,
    count(*) AS plays, avg(coalesce(yards_gained, 0)) AS yards_per_play,
    avg(is_success::INT) AS success_rate, avg(ppa) AS avg_ppa
FROM (SELECT *, abs(offense_score::BIGINT - defense_score) AS gap FROM latest_plays)
WHERE offense IS NOT NULL AND down IS NOT NULL AND distance IS NOT NULL
    AND play_type IN ('Rush', 'Pass', 'Sack', 'Interception', 'Fumble')
GROUP BY ALL

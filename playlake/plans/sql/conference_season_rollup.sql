SELECT CASE grouping(season, offense_conference, offense)
        WHEN 0 THEN 'team' WHEN 1 THEN 'conference' WHEN 3 THEN 'season' ELSE 'all' END AS level,
    season, offense_conference AS conference, offense AS team,
    count(DISTINCT game_id) AS games, count(*) AS plays,
    sum(coalesce(yards_gained, 0))::BIGINT AS total_yards,
    avg(coalesce(yards_gained, 0)) AS yards_per_play, avg(ppa) AS avg_ppa
FROM latest_plays
WHERE down IS NOT NULL AND distance IS NOT NULL
GROUP BY ROLLUP (season, offense_conference, offense)
HAVING count(*) > 0

WITH used AS (FROM latest_plays
    WHERE down IS NOT NULL AND distance IS NOT NULL AND offense IS NOT NULL)
SELECT *, round(yards * 10000 // plays, -1) / 10000 AS yards_per_play,
    rank() OVER (PARTITION BY season, week ORDER BY yards_per_play DESC)::INT AS ypp_rank
FROM (
    SELECT weeks.season, weeks.week, offense AS team, count(*) AS plays,
        sum(coalesce(yards_gained, 0))::BIGINT AS yards
    FROM (SELECT DISTINCT season, week FROM used) weeks
    JOIN used ON used.season = weeks.season AND used.week <= weeks.week
    GROUP BY ALL)

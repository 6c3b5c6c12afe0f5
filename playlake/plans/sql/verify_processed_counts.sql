SELECT season, week, count(*) AS count FROM plays GROUP BY ALL ORDER BY season, week

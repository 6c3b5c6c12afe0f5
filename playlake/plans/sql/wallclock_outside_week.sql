SELECT plays.season, plays.week, actual.season AS actual_season, actual.week AS actual_week,
    count(*) AS row_count, count(DISTINCT game_id) AS games, min(wallclock) AS earliest,
    max(wallclock) AS latest
FROM plays LEFT JOIN season_weeks actual ON starts_at <= wallclock AND wallclock < ends_at
WHERE wallclock IS NOT NULL
    AND (actual.season IS DISTINCT FROM plays.season OR actual.week IS DISTINCT FROM plays.week)
GROUP BY ALL

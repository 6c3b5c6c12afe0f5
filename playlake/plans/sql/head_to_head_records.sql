SELECT team, opponent, count(*) AS games,
    count(*) FILTER (scored > allowed) AS wins,
    count(*) FILTER (scored < allowed) AS losses,
    count(*) FILTER (scored = allowed) AS ties,
    sum(scored)::BIGINT AS points_for,
    sum(allowed)::BIGINT AS points_against,
    max(season) AS last_season,
    last(week ORDER BY season, week) AS last_week,
    last(scored::BIGINT - allowed ORDER BY season, week, game_id, home) AS last_margin
FROM game_sides
GROUP BY ALL

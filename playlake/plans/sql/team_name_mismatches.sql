SELECT *, (
    SELECT team FROM teams
    WHERE starts_with(lower(trim(name, ' ')) || ' ', lower(trim(team, ' ')) || ' ')
    ORDER BY length(lower(trim(team, ' '))) DESC, team
    LIMIT 1) AS suggested_team
FROM (
    SELECT name, count(*) AS mentions, count(DISTINCT game_id) AS games
    FROM (SELECT game_id, unnest([offense, defense, home, away]) AS name FROM plays)
    WHERE name IS NOT NULL AND name NOT IN (SELECT team FROM teams)
    GROUP BY ALL)

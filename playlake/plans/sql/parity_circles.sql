WITH RECURSIVE reach AS (
    SELECT season, team AS origin, team FROM game_sides
    UNION
    SELECT season, origin, opponent FROM reach JOIN game_sides USING (season, team)
        WHERE scored > allowed)
SELECT *, count(*) OVER (PARTITION BY season, circle) AS circle_size
FROM (
    SELECT season, origin AS team, min(team) AS circle
    FROM (FROM reach INTERSECT SELECT season, team, origin FROM reach)
    GROUP BY season, origin)

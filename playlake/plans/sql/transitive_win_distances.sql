WITH RECURSIVE wins AS (SELECT DISTINCT season, team, opponent FROM game_sides
    WHERE scored > allowed),
members AS (
    SELECT season, team, count(*) OVER (PARTITION BY season) AS size,
        first_value(team) OVER (PARTITION BY season
            ORDER BY count(*) FILTER (scored > allowed) DESC, team) AS leader
    FROM game_sides
    GROUP BY season, team),
chains AS (
    SELECT season, team, size, 0 AS hops, NULL::VARCHAR AS beaten_by FROM members
        WHERE team = leader
    UNION
    SELECT season, opponent, size, hops + 1, team FROM chains JOIN wins USING (season, team)
        WHERE hops < size)
SELECT season, team, leader, hops, beaten_by
FROM members LEFT JOIN chains USING (season, team)
QUALIFY row_number() OVER (PARTITION BY season, team ORDER BY hops, beaten_by) = 1

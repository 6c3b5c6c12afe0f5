WITH RECURSIVE members AS (
    SELECT season, team, count(*) FILTER (scored < allowed) AS losses,
        count(*) OVER (PARTITION BY season) AS size
    FROM game_sides
    GROUP BY season, team),
shares AS (
    SELECT season, team, opponent AS receiver, size, 1 / losses AS share
    FROM game_sides JOIN members USING (season, team)
    WHERE scored < allowed
    UNION ALL
    SELECT season, giver.team, taker.team, giver.size, if(giver.losses = 0, 1 / giver.size, 0)
    FROM members giver JOIN members taker USING (season)),
scores AS (
    SELECT 0 AS step, season, team, 1 / size AS score FROM members
    UNION ALL
    SELECT step + 1, season, receiver, 0.15 / size + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (season, team)
    WHERE step < 20
    GROUP BY step, season, receiver, size)
SELECT season, team, score FROM scores WHERE step = 20

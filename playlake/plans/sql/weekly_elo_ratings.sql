WITH RECURSIVE turns AS (SELECT *, dense_rank() OVER (ORDER BY season, week) AS turn
    FROM game_sides),
ratings AS (
    SELECT DISTINCT 0::BIGINT AS turn, team, NULL::DOUBLE AS rating_before,
        1500::DOUBLE AS rating_after FROM turns
    UNION ALL
    SELECT own.turn + 1, own.team, own.rating_after, own.rating_after + 20 * coalesce(avg(
        CASE WHEN scored > allowed THEN 1 WHEN scored = allowed THEN 0.5 ELSE 0 END
            - 1 / (1 + 10 ** ((other.rating_after - own.rating_after) / 400))), 0)
    FROM ratings own
    LEFT JOIN turns ON turns.turn = own.turn + 1 AND turns.team = own.team
    LEFT JOIN ratings other ON other.team = turns.opponent
    WHERE own.turn < (SELECT max(turn) FROM turns)
    GROUP BY own.turn, own.team, own.rating_after)
SELECT team, season, week, count(*) AS games, rating_before, rating_after
FROM turns JOIN ratings USING (turn, team)
GROUP BY ALL

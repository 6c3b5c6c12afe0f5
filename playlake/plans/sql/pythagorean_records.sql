SELECT *,
    games * pow(greatest(points_for, 0), 2.37)
        / nullif(pow(greatest(points_for, 0), 2.37) + pow(greatest(points_against, 0), 2.37), 0)
        AS expected_wins,
    wins + ties / 2 - expected_wins AS luck
FROM (
    SELECT season, team, count(*) AS games,
        count(*) FILTER (scored > allowed) AS wins,
        count(*) FILTER (scored < allowed) AS losses,
        count(*) FILTER (scored = allowed) AS ties,
        sum(scored)::BIGINT AS points_for,
        sum(allowed)::BIGINT AS points_against,
        count(*) FILTER (scored::BIGINT - allowed BETWEEN 1 AND 8) AS close_wins,
        count(*) FILTER (allowed::BIGINT - scored BETWEEN 1 AND 8) AS close_losses
    FROM game_sides
    GROUP BY ALL)

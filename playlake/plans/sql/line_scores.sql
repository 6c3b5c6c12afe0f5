WITH scores AS (
    SELECT *, offense AS team, offense_score::BIGINT AS score FROM plays
    UNION ALL
    SELECT *, defense, defense_score FROM plays),
-- A period's first row shows the score at the end of the period before.
dated AS (
    SELECT *, period::BIGINT - (is_placed AND 1 = row_number() OVER (
        PARTITION BY game_id, season, week, home, away, team, period, is_placed
        ORDER BY drive_number, play_number, score))::INT AS quarter
    FROM (SELECT *, drive_number IS NOT NULL AND play_number IS NOT NULL AS is_placed FROM scores)
    WHERE score IS NOT NULL),
reached AS (
    SELECT game_id, season, week, team, opponent, team = home AS is_home, overtime,
        scored::BIGINT AS points,
        coalesce(max(score) FILTER (quarter <= 1), 0) AS after_1,
        coalesce(max(score) FILTER (quarter <= 2), 0) AS after_2,
        coalesce(max(score) FILTER (quarter <= 3), 0) AS after_3,
        coalesce(max(score) FILTER (quarter <= 4), 0) AS after_4
    FROM game_sides JOIN dated USING (game_id, season, week, home, away, team)
    GROUP BY ALL)
SELECT game_id, season, week, team, opponent, is_home,
    after_1 AS quarter_1,
    after_2 - after_1 AS quarter_2,
    after_3 - after_2 AS quarter_3,
    if(overtime, after_4, points) - after_3 AS quarter_4,
    if(overtime, points - after_4, 0) AS overtime_points,
    points
FROM reached

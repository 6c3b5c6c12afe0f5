-- Each game twice, as seen by either team.
SELECT *, home AS team, away AS opponent, home_points AS scored, away_points AS allowed
    FROM game_scores
UNION ALL
SELECT *, away, home, away_points, home_points FROM game_scores

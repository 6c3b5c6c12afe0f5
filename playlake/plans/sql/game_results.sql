SELECT * EXCLUDE (overtime),
    CASE WHEN home_points > away_points THEN home
        WHEN away_points > home_points THEN away END AS winner,
    overtime
FROM game_scores

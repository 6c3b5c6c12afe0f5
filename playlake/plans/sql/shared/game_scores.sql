-- Each game with both sides' points.
SELECT game_id, season, week, home, away,
    greatest(max(offense_score) FILTER (offense = home), max(defense_score) FILTER (defense = home))
        AS home_points,
    greatest(max(offense_score) FILTER (offense = away), max(defense_score) FILTER (defense = away))
        AS away_points,
    coalesce(max(period) > 4, false) AS overtime
FROM plays
WHERE game_id IS NOT NULL AND home <> away
GROUP BY ALL
HAVING home_points IS NOT NULL AND away_points IS NOT NULL

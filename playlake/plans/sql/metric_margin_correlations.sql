WITH metrics AS (
    FROM (
        SELECT game_id, season, week, home, away, offense,
            avg(yards_gained) AS yards_per_play,
            avg((yards_gained >= 20)::INT) AS big_play_pct,
            avg((yards_gained >= distance)::INT) FILTER (down = 3) AS third_down_pct,
            avg(ppa) AS avg_ppa
        FROM plays
        WHERE down IS NOT NULL AND distance IS NOT NULL
        GROUP BY ALL)
    UNPIVOT (amount FOR metric IN (yards_per_play, big_play_pct, third_down_pct, avg_ppa))),
edges AS (
    SELECT game_id, season, week, home, away, metric,
        max(amount) FILTER (offense = home) - max(amount) FILTER (offense = away) AS edge
    FROM metrics
    GROUP BY ALL)
SELECT season, metric, count(edge) AS games,
    if(max(edge) - min(edge) > 1e-12, nullif(corr(edge, home_points::DOUBLE - away_points), 'nan'),
        NULL) AS correlation
FROM (FROM game_scores,
    unnest(['yards_per_play', 'big_play_pct', 'third_down_pct', 'avg_ppa']) names(metric))
LEFT JOIN edges USING (game_id, season, week, home, away, metric)
GROUP BY ALL

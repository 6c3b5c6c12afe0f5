SELECT team, season,
    round(sum(round(big_play_pct * 1e5)::BIGINT) // count(big_play_pct), -2) / 1e5
        AS avg_big_play_pct,
    sum(big_plays)::BIGINT AS total_big_plays,
    count(*) AS games
FROM team_games
GROUP BY ALL
ORDER BY avg_big_play_pct DESC NULLS LAST, season, team NULLS FIRST
LIMIT 20

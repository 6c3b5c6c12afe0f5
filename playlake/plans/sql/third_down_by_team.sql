SELECT team,
    round(sum(round(third_down_pct * 1e5)::BIGINT) // count(third_down_pct), -2) / 1e5
        AS avg_3rd_pct,
    sum(third_down_conv)::BIGINT AS total_conversions,
    sum(third_down_attempts)::BIGINT AS total_attempts,
    count(*) AS games
FROM team_games
WHERE third_down_attempts > 0
GROUP BY ALL
ORDER BY avg_3rd_pct DESC NULLS LAST, team NULLS FIRST

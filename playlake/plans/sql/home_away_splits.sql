SELECT is_home,
    round(sum(round(yards_per_play * 1e5)::BIGINT) // count(yards_per_play), -3) / 1e5 AS avg_ypp,
    round(sum(round(success_rate * 1e5)::BIGINT) // count(success_rate), -2) / 1e5
        AS avg_success_rate,
    round(sum(round(third_down_pct * 1e5)::BIGINT) // count(third_down_pct), -2) / 1e5
        AS avg_3rd_pct,
    round(sum(round(avg_ppa * 1e5)::BIGINT) // count(avg_ppa), -1) / 1e5 AS avg_ppa,
    count(*) AS games
FROM team_games
GROUP BY ALL
ORDER BY is_home DESC NULLS LAST

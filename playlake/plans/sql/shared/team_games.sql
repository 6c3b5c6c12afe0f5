-- Offensive statistics per team and game, rounded on whole numbers.
SELECT game_id, season, week, team, opponent, is_home, plays, total_yards,
    round(total_yards * 10000 // plays, -1) / 10000 AS yards_per_play,
    round(successes * 10000 // plays, -1) / 10000 AS success_rate,
    third_down_attempts, third_down_conv,
    round(third_down_conv * 10000 // nullif(third_down_attempts, 0), -1) / 10000 AS third_down_pct,
    big_plays,
    round(big_plays * 10000 // plays, -1) / 10000 AS big_play_pct,
    scoring_plays,
    round(ppa_trillionths // nullif(with_ppa, 0) // 10000000, -1) / 100000 AS avg_ppa
FROM (
    SELECT game_id, season, week, offense AS team, defense AS opponent, home = offense AS is_home,
        count(*) AS plays,
        sum(yards_gained)::BIGINT AS total_yards,
        count(*) FILTER (yards_gained >= distance * CASE
            WHEN down = 1 THEN 0.5 WHEN down = 2 THEN 0.7 WHEN down IN (3, 4) THEN 1 END)
                AS successes,
        count(*) FILTER (down = 3) AS third_down_attempts,
        sum((down = 3 AND yards_gained >= distance)::INT)::BIGINT AS third_down_conv,
        sum((yards_gained >= 20)::INT)::BIGINT AS big_plays,
        sum(scoring::INT)::BIGINT AS scoring_plays,
        sum(round(ppa * 1e12)::HUGEINT) AS ppa_trillionths,
        count(ppa) AS with_ppa
    FROM counted_plays
    WHERE down IS NOT NULL AND distance IS NOT NULL
    GROUP BY ALL)

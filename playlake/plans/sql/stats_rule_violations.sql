SELECT season, rule, count(*) AS rows_checked, count(*) FILTER (broken) AS violations,
    min(game_id) FILTER (broken) AS first_game_id
FROM (
    SELECT season, game_id,
        game_id IS NULL AS game_id_null,
        team IS NULL AS team_null,
        opponent IS NULL AS opponent_null,
        is_home IS NULL AS is_home_null,
        total_yards IS NULL AS total_yards_null,
        third_down_conv IS NULL AS third_down_conv_null,
        big_plays IS NULL AS big_plays_null,
        scoring_plays IS NULL AS scoring_plays_null,
        team = opponent AS own_opponent,
        count(game_id) OVER (PARTITION BY game_id) NOT IN (0, 2) AS rows_per_game
    FROM team_games)
    UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (season, game_id))))
GROUP BY ALL

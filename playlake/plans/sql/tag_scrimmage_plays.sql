SELECT game_id, season, week, offense AS team, defense AS opponent, home = offense AS is_home,
    yards_gained, ppa, scoring, down, distance,
    coalesce(yards_gained >= distance * CASE
        WHEN down = 1 THEN 0.5 WHEN down = 2 THEN 0.7 WHEN down IN (3, 4) THEN 1 END, false)
            AS is_success,
    down = 3 AS is_third_down,
    down = 3 AND yards_gained >= distance AS is_third_down_conversion,
    yards_gained >= 20 AS is_big_play
FROM plays
WHERE down IS NOT NULL AND distance IS NOT NULL

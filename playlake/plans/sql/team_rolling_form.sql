SELECT team, season, week, game_id, row_number() OVER so_far::INT AS game_no, plays,
    yards / plays AS game_ypp,
    sum(yards) OVER last_five / sum(plays) OVER last_five AS last5_ypp,
    sum(yards) OVER so_far / sum(plays) OVER so_far AS season_ypp
FROM (
    SELECT offense AS team, season, week, game_id, count(*) AS plays,
        sum(coalesce(yards_gained, 0)) AS yards
    FROM latest_plays
    WHERE down IS NOT NULL AND distance IS NOT NULL AND offense IS NOT NULL
    GROUP BY ALL)
WINDOW so_far AS (PARTITION BY team, season ORDER BY week, game_id),
    last_five AS (PARTITION BY team, season ORDER BY week, game_id ROWS 4 PRECEDING)

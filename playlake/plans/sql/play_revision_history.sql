WITH records AS (
    SELECT DISTINCT *, struct_pack(*COLUMNS(* EXCLUDE (record_id, season, week, pulled_team,
        landed_at))) AS content
    FROM plays
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL),
marked AS (
    SELECT *, content IS DISTINCT FROM lag(content)
        OVER (PARTITION BY game_id, play_id ORDER BY record_id) AS starts
    FROM records),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY game_id, play_id ORDER BY record_id)::INT
        AS version_no
    FROM marked)
SELECT game_id, play_id, version_no, yards_gained, ppa, arg_min(landed_at, record_id) AS valid_from,
    lead(valid_from) OVER (PARTITION BY game_id, play_id ORDER BY version_no) AS valid_to,
    count(*) AS copies
FROM numbered
GROUP BY game_id, play_id, version_no, yards_gained, ppa

WITH records AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (record_id, season, week, pulled_team, landed_at)))
        AS content
    FROM plays
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL)
SELECT game_id, pulls, sum(copies)::BIGINT AS row_count, count(*) AS distinct_plays,
    row_count / distinct_plays AS inflation,
    count(*) FILTER (seen_in < pulls) AS partial_plays,
    count(*) FILTER (tellings > 1) AS conflicting_plays
FROM (
    SELECT game_id, play_id, count(*) AS copies, count(DISTINCT pulled_team) AS seen_in,
        count(DISTINCT content) AS tellings
    FROM records
    GROUP BY ALL)
JOIN (SELECT game_id, count(DISTINCT pulled_team) AS pulls FROM records GROUP BY ALL)
    USING (game_id)
GROUP BY game_id, pulls

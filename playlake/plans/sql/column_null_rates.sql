SELECT kind AS play_type, column_name, count(*) AS row_count,
    count(*) FILTER (is_null) AS null_count,
    null_count / row_count AS null_rate
FROM (SELECT play_type AS kind,
    COLUMNS(* EXCLUDE (record_id, season, week, pulled_team, landed_at)) IS NULL FROM plays)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (kind))))
GROUP BY kind, column_name

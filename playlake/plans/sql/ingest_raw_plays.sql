SELECT team, season, week, object_key,
    CASE WHEN landed THEN 'skipped' WHEN elements > 0 THEN 'success' WHEN elements = 0 THEN 'empty'
        ELSE 'failed' END AS outcome,
    if(landed, NULL, attempt) AS attempt,
    if(landed, NULL, nullif(elements, 0)) AS plays_landed
FROM (SELECT *, object_key IN (SELECT object_key FROM raw_files) AS landed FROM request_grid)
LEFT JOIN (FROM decisive_answers WHERE run_no = 1) USING (team, season, week)

-- The landing area after the first ingest run.
SELECT object_key, landed_at, content FROM raw_files
UNION ALL
SELECT object_key, requested_at, payload
FROM request_grid JOIN decisive_answers USING (team, season, week)
WHERE run_no = 1 AND elements > 0 AND object_key NOT IN (SELECT object_key FROM raw_files)

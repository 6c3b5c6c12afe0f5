-- The landing area after both ingest runs, with the run that landed each file; the archive is run 0.
SELECT 0 AS run_no, object_key, landed_at, content FROM raw_files
UNION ALL
SELECT run_no, object_key, requested_at, payload
FROM request_grid JOIN decisive_answers USING (team, season, week)
WHERE run_no IN (1, 2) AND elements > 0 AND object_key NOT IN (SELECT object_key FROM raw_files)
QUALIFY run_no = min(run_no) OVER (PARTITION BY object_key)

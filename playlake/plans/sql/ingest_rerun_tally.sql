WITH first_run AS ({ingest_raw_plays}),
both_runs AS (
    SELECT 1 AS run_no, outcome, plays_landed FROM first_run
    UNION ALL
    SELECT 2,
        CASE WHEN outcome IN ('skipped', 'success') THEN 'skipped' WHEN elements > 0 THEN 'success'
            WHEN elements = 0 THEN 'empty' ELSE 'failed' END,
        if(outcome IN ('skipped', 'success'), 0, elements)
    FROM first_run LEFT JOIN (FROM decisive_answers WHERE run_no = 2) USING (team, season, week))
SELECT run_no, outcome, count(both_runs.outcome) AS requests,
    coalesce(sum(plays_landed), 0)::BIGINT AS plays_landed
FROM (FROM (VALUES (1), (2)) runs(run_no),
    (VALUES ('success'), ('skipped'), ('empty'), ('failed')) kinds(outcome))
LEFT JOIN both_runs USING (run_no, outcome)
GROUP BY ALL

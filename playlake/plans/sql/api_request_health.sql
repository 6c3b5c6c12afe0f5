SELECT run_no, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
    count(*) AS responses,
    count(DISTINCT (team, season, week)) AS requests,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status >= 500) AS server_errors,
    count(*) FILTER (http_status IS NULL) AS network_failures,
    sum(CASE
        WHEN http_status = 429 AND retry_after IS NOT NULL THEN retry_after
        WHEN http_status = 429 OR http_status >= 500 OR http_status IS NULL THEN 1 << attempt
        ELSE 0 END)::BIGINT AS wait_seconds
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
WHERE attempt BETWEEN 1 AND 5
GROUP BY ALL

-- Each run's first decisive answer to each request, with its number of elements.
SELECT * FROM (
    SELECT *, CASE
        WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 0
        WHEN http_status = 200 AND json_type(try_cast(payload AS JSON)) = 'ARRAY'
            THEN json_array_length(try_cast(payload AS JSON))::BIGINT END AS elements
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 5)
WHERE elements IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_no, team, season, week
    ORDER BY attempt, response_id) = 1

WITH requests AS (
    SELECT team, season, week, landed_at, elements, coalesce(len(elements), 0) AS size
    FROM request_grid LEFT JOIN parsed_files USING (object_key)),
mentions AS (
    SELECT team AS owner, season, week, unnest([play ->> '$.home', play ->> '$.away']) AS team
    FROM (SELECT team, season, week, unnest(elements) AS play FROM requests))
SELECT team, season, count(landed_at) AS files, count(*) FILTER (size > 0) AS usable_files,
    sum(size)::BIGINT AS plays, count(*) FILTER (landed_at >= ends_at) AS late_files,
    coalesce(list(week ORDER BY week) FILTER (size = 0 AND is_named), []) AS missing_weeks
FROM requests
LEFT JOIN (SELECT DISTINCT team, season, week, true AS is_named FROM mentions WHERE team <> owner)
    USING (team, season, week)
LEFT JOIN season_weeks USING (season, week)
GROUP BY ALL

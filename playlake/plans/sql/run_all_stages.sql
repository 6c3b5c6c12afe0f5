SELECT stage, 'OK' AS status, row_count, NULL::VARCHAR AS error
FROM (
    SELECT '1-Ingest' AS stage, NULL::BIGINT AS row_count
    UNION ALL SELECT '2-Convert', count(*) FROM converted_plays
    UNION ALL SELECT '3-Aggregate', count(*) FROM team_games)

-- One row per element of each play file, and one without a play per unparsable file.
SELECT object_key, landed_at, season, week, len(elements) AS total_plays,
    unnest(elements) AS play, generate_subscripts(elements, 1)::INT AS element_no
FROM play_files
UNION ALL
SELECT object_key, landed_at, season, week, NULL, NULL, NULL FROM play_files WHERE elements IS NULL

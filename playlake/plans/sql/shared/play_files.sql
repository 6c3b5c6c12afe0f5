-- The files that hold plays, with their season and week.
SELECT *,
    regexp_extract(object_key, 'year=(\d+)', 1)::INT AS season,
    regexp_extract(object_key, 'week=(\d+)', 1)::INT AS week
FROM parsed_files
WHERE regexp_full_match(object_key, 'raw/year=\d+/week=\d+/[^/]*\.json')

-- Each file's elements: none if it is blank, null if it is no array of objects.
SELECT object_key, landed_at, content,
    CASE
        WHEN regexp_full_match(content, '\s*') THEN []
        WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
            THEN json_extract(parsed, '$[*]') END AS elements
FROM (SELECT *, try_cast(content AS JSON) AS parsed FROM landed_files)

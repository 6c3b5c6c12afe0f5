-- The files that the conversion reads.
SELECT object_key, landed_at, content FROM raw_files

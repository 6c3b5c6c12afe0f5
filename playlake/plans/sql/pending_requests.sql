SELECT * FROM request_grid WHERE object_key NOT IN (SELECT object_key FROM raw_files)

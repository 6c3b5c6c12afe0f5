SELECT * EXCLUDE (object_key, landed_at, element_no, total_plays, play) FROM converted_plays

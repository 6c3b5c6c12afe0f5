-- The newest copy of each play.
SELECT *,
    coalesce(yards_gained >= distance * CASE
        WHEN down = 1 THEN 0.5 WHEN down = 2 THEN 0.7 WHEN down IN (3, 4) THEN 1 END, false)
            AS is_success
FROM plays
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY record_id DESC) = 1

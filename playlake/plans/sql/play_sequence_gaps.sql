SELECT game_id, drive_number,
    lag(play_number, 1, 0) OVER (PARTITION BY game_id, drive_number ORDER BY play_number) + 1
        AS first_missing,
    play_number - 1 AS last_missing
FROM (SELECT DISTINCT game_id, drive_number, play_number FROM plays)
WHERE game_id IS NOT NULL AND drive_number IS NOT NULL AND play_number >= 1
QUALIFY first_missing <= last_missing

SELECT *, game_id IN (
    SELECT game_id FROM plays
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL
        AND landed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS refreshed
FROM team_games

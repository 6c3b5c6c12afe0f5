SELECT latest_plays.* EXCLUDE (pulled_team, landed_at, is_success), copies
FROM latest_plays
JOIN (SELECT game_id, play_id, count(*) AS copies FROM plays GROUP BY ALL) USING (game_id, play_id)

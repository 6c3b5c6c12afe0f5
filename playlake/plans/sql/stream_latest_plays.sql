SELECT game_id, play_id, record_id, season, week, offense, play_type, yards_gained, ppa, landed_at
FROM latest_plays

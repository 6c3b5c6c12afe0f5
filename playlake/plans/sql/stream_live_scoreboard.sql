SELECT game_id, home, away,
    if(offense = home, offense_score, defense_score) AS home_score,
    if(offense = home, defense_score, offense_score) AS away_score,
    offense AS possession, drive_number, play_number, period,
    60 * clock.minutes::BIGINT + clock.seconds AS seconds_left
FROM plays
WHERE game_id IS NOT NULL AND drive_number IS NOT NULL AND play_number IS NOT NULL
    AND offense_score IS NOT NULL AND defense_score IS NOT NULL AND offense IN (home, away)
QUALIFY row_number() OVER (PARTITION BY game_id
    ORDER BY drive_number DESC, play_number DESC, record_id DESC) = 1

SELECT DISTINCT ours.record_id AS home_record_id, theirs.record_id AS away_record_id, game_id,
    play_id,
    ours.yards_gained AS home_yards, theirs.yards_gained AS away_yards, ours.ppa AS home_ppa,
    theirs.ppa AS away_ppa
FROM plays ours JOIN plays theirs USING (game_id, play_id)
WHERE ours.pulled_team = ours.home AND theirs.pulled_team = theirs.away
    AND abs(epoch_us(ours.landed_at) - epoch_us(theirs.landed_at)) <= 336 * 3600e6
    AND (ours.yards_gained IS DISTINCT FROM theirs.yards_gained
        OR ours.ppa IS DISTINCT FROM theirs.ppa)

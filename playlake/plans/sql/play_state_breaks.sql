WITH checked AS (
    SELECT *, lag(latest_plays) OVER (PARTITION BY game_id, drive_id ORDER BY play_number, play_id)
        AS earlier
    FROM latest_plays
    WHERE drive_id IS NOT NULL AND play_number IS NOT NULL),
compared AS (
    SELECT game_id, play_id,
        unnest(['yards_to_goal', 'down', 'distance', 'offense_score', 'defense_score'])
            AS column_name,
        earlier.play_id AS previous_play_id,
        unnest([
            earlier.yards_to_goal::BIGINT - earlier.yards_gained,
            if(earlier.yards_gained >= earlier.distance, 1, earlier.down::BIGINT + 1),
            if(earlier.yards_gained >= earlier.distance,
                least(10, earlier.yards_to_goal::BIGINT - earlier.yards_gained),
                earlier.distance::BIGINT - earlier.yards_gained),
            earlier.offense_score,
            earlier.defense_score]) AS expected,
        unnest([yards_to_goal, down, distance, offense_score, defense_score])::BIGINT AS found
    FROM checked
    WHERE play_number = earlier.play_number::BIGINT + 1 AND offense = earlier.offense
        AND earlier.play_type IN ('Rush', 'Pass', 'Sack') AND NOT earlier.scoring
        AND list_count([earlier.down, earlier.distance, earlier.yards_to_goal, earlier.yards_gained])
            = 4)
FROM compared WHERE found <> expected

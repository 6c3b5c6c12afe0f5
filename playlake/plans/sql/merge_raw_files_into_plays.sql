WITH candidates AS (
    SELECT *, true AS is_stored FROM latest_plays
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM converted_plays
        WHERE game_id IS NOT NULL AND play_id IS NOT NULL)
SELECT game_id, play_id, season, week, offense, down, yards_gained, ppa, wallclock, landed_at,
    CASE WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY game_id, play_id) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id
    ORDER BY landed_at DESC, is_stored DESC, object_key DESC, element_no DESC) = 1

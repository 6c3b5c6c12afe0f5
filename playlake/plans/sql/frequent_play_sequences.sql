WITH drives AS (
    SELECT game_id, drive_id, list(play_type ORDER BY play_number, play_id) AS types,
        coalesce(bool_or(scoring), false) AS scored
    FROM latest_plays
    WHERE drive_id IS NOT NULL AND play_number IS NOT NULL AND play_type IS NOT NULL
        AND down IS NOT NULL AND distance IS NOT NULL
    GROUP BY ALL)
SELECT types[place:place + size - 1] AS play_types,
    count(DISTINCT (game_id, drive_id)) AS drives,
    count(*) AS occurrences,
    count(DISTINCT (game_id, drive_id)) FILTER (scored) / count(DISTINCT (game_id, drive_id))
        AS scoring_share
FROM (SELECT *, generate_subscripts(types, 1) AS place FROM drives), range(2, 5) sizes(size)
WHERE place + size - 1 <= len(types)
GROUP BY play_types
HAVING 100 * count(DISTINCT (game_id, drive_id)) >= (SELECT count(*) FROM drives)

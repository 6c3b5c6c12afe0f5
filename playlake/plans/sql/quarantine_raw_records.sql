WITH graded AS (
    SELECT object_key,
        game_id IS NULL OR (play ->> '$.id') IS NULL AS is_rejected,
        list_count(json_extract_string(play, [
            '$.gameId', '$.driveId', '$.id', '$.driveNumber', '$.playNumber', '$.offense',
            '$.offenseConference', '$.offenseScore', '$.defense', '$.defenseConference',
            '$.defenseScore', '$.home', '$.away', '$.period', '$.clock', '$.offenseTimeouts',
            '$.defenseTimeouts', '$.yardline', '$.yardsToGoal', '$.down', '$.distance',
            '$.yardsGained', '$.scoring', '$.playType', '$.playText', '$.ppa', '$.wallclock',
            '$.clock.minutes', '$.clock.seconds'])) AS given,
        list_count([
            game_id::TEXT, drive_id::TEXT, play_id::TEXT, drive_number::TEXT,
            play_number::TEXT, offense::TEXT, offense_conference::TEXT, offense_score::TEXT,
            defense::TEXT, defense_conference::TEXT, defense_score::TEXT, home::TEXT,
            away::TEXT, period::TEXT, clock::TEXT, offense_timeouts::TEXT,
            defense_timeouts::TEXT, yardline::TEXT, yards_to_goal::TEXT, down::TEXT,
            distance::TEXT, yards_gained::TEXT, scoring::TEXT, play_type::TEXT,
            play_text::TEXT, ppa::TEXT, wallclock::TEXT, clock.minutes::TEXT,
            clock.seconds::TEXT]) AS usable
    FROM converted_plays
    WHERE play IS NOT NULL)
SELECT object_key, file_status, count(given) AS elements,
    count(*) FILTER (NOT is_rejected AND usable = given) AS clean,
    count(*) FILTER (NOT is_rejected AND usable < given) AS damaged,
    count(*) FILTER (is_rejected) AS rejected
FROM (
    SELECT object_key,
        CASE WHEN elements IS NULL THEN 'unparsable' WHEN len(elements) = 0 THEN 'empty'
            ELSE 'parsed' END AS file_status
    FROM play_files)
LEFT JOIN graded USING (object_key)
GROUP BY ALL

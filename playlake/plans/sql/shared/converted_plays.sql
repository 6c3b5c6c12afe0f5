-- The typed row of each raw element. An ill-typed member is null.
SELECT
    if(json_type(play, '$.gameId') LIKE '%INT', try_cast(play ->> '$.gameId' AS BIGINT), NULL)
        AS game_id,
    texts['driveId'] AS drive_id,
    texts['id'] AS play_id,
    integers['driveNumber'] AS drive_number,
    integers['playNumber'] AS play_number,
    texts['offense'] AS offense,
    texts['offenseConference'] AS offense_conference,
    integers['offenseScore'] AS offense_score,
    texts['defense'] AS defense,
    texts['defenseConference'] AS defense_conference,
    integers['defenseScore'] AS defense_score,
    texts['home'] AS home,
    texts['away'] AS away,
    integers['period'] AS period,
    if(json_type(play, '$.clock') = 'OBJECT',
        struct_pack(minutes := integers['clock.minutes'], seconds := integers['clock.seconds']),
        NULL) AS clock,
    integers['offenseTimeouts'] AS offense_timeouts,
    integers['defenseTimeouts'] AS defense_timeouts,
    integers['yardline'] AS yardline,
    integers['yardsToGoal'] AS yards_to_goal,
    integers['down'] AS down,
    integers['distance'] AS distance,
    integers['yardsGained'] AS yards_gained,
    if(json_type(play, '$.scoring') = 'BOOLEAN', (play ->> '$.scoring') = 'true', NULL) AS scoring,
    texts['playType'] AS play_type,
    texts['playText'] AS play_text,
    if(json_type(play, '$.ppa') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
        try_cast(play ->> '$.ppa' AS DOUBLE), NULL) AS ppa,
    CASE
        WHEN regexp_matches(texts['wallclock'], '^\d{4}-.*:.*[Z+-]')
            THEN try_cast(texts['wallclock'] AS TIMESTAMPTZ)
        WHEN regexp_matches(texts['wallclock'], '^\d{4}-')
            THEN try_cast(texts['wallclock'] AS TIMESTAMP) AT TIME ZONE 'UTC' END AS wallclock,
    season, week, object_key, landed_at, element_no, total_plays, play
FROM (
    SELECT *,
        list_distinct(json_keys(play) || ['clock.minutes', 'clock.seconds']) AS members,
        map(members, [
            if(json_type(play, '$.' || member) LIKE '%INT',
                try_cast(play ->> ('$.' || member) AS INT), NULL)
            FOR member IN members]) AS integers,
        map(members, [
            if(json_type(play, '$.' || member) NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY'),
                play ->> ('$.' || member), NULL)
            FOR member IN members]) AS texts
    FROM raw_elements)

SELECT season, member,
    CASE
        WHEN bool_and(kind LIKE '%INT') THEN 'bigint'
        WHEN bool_and(kind LIKE '%INT' OR kind = 'DOUBLE') THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string' END AS inferred_type,
    count(kind) AS filled,
    member IN (
        'gameId', 'driveId', 'id', 'driveNumber', 'playNumber', 'offense',
        'offenseConference', 'offenseScore', 'defense', 'defenseConference', 'defenseScore',
        'home', 'away', 'period', 'clock', 'offenseTimeouts', 'defenseTimeouts', 'yardline',
        'yardsToGoal', 'down', 'distance', 'yardsGained', 'scoring', 'playType', 'playText',
        'ppa', 'wallclock') AS declared
FROM (
    SELECT season, unnest(json_keys(play)) AS member,
        nullif(unnest(json_type(play, '$.*')), 'NULL') AS kind
    FROM raw_elements)
GROUP BY season, member

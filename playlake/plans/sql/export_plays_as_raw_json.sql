SELECT 'raw/year=' || season || '/week=' || week || '/' || replace(pulled_team, ' ',
    '_') || '_plays.json' AS object_key,
    count(*) AS plays, count(DISTINCT game_id) AS games, sum(yards_gained)::BIGINT AS total_yards,
    sum(length(play_text))::BIGINT AS text_chars, max(wallclock) AS last_wallclock
FROM plays
GROUP BY ALL

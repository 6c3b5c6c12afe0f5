SELECT season, offense AS team, trim(split_part(play_text, ' carries for ', 1), ' ') AS player,
    count(*) AS carries, sum(coalesce(yards_gained, 0))::BIGINT AS yards,
    count(*) FILTER (scoring) AS touchdowns, count(DISTINCT game_id) AS games,
    rank() OVER (PARTITION BY season ORDER BY yards DESC)::INT AS yards_rank
FROM latest_plays
WHERE offense IS NOT NULL AND play_type = 'Rush' AND contains(play_text, ' carries for ')
    AND player <> ''
GROUP BY season, team, player
QUALIFY yards_rank <= 25

WITH offenses AS (
    SELECT game_id, offense AS team, defense AS opponent, count(*) AS plays,
        sum(coalesce(yards_gained, 0))::BIGINT AS yards,
        count(*) FILTER (play_type IN ('Interception', 'Fumble')) AS turnovers
    FROM latest_plays
    WHERE down IS NOT NULL AND distance IS NOT NULL AND offense <> defense
    GROUP BY ALL)
SELECT own.*, opp.plays AS opp_plays, opp.yards AS opp_yards, opp.turnovers AS opp_turnovers,
    own.yards / own.plays - opp.yards / opp.plays AS ypp_edge,
    opp.turnovers - own.turnovers AS turnover_margin
FROM offenses own
LEFT JOIN offenses opp
    ON opp.game_id = own.game_id AND opp.team = own.opponent AND opp.opponent = own.team

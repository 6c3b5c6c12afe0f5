WITH played AS (
    SELECT game_sides.*, own.conference, own.conference = other.conference AS in_conference,
        row_number() OVER (PARTITION BY season, game_sides.team ORDER BY week, game_id, home, away)
            - row_number() OVER (
                PARTITION BY season, game_sides.team, scored > allowed
                    ORDER BY week, game_id, home, away) AS run
    FROM game_sides
    JOIN teams own ON own.team = game_sides.team
    LEFT JOIN teams other ON other.team = opponent
    WHERE own.conference IS NOT NULL)
SELECT season, team, conference,
    count(*) FILTER (scored > allowed) AS wins,
    count(*) FILTER (scored < allowed) AS losses,
    count(*) FILTER (scored = allowed) AS ties,
    sum(scored)::BIGINT AS points_for,
    sum(allowed)::BIGINT AS points_against,
    count(*) FILTER (scored > allowed AND in_conference) AS conference_wins,
    count(*) FILTER (scored < allowed AND in_conference) AS conference_losses,
    max(run_wins) AS longest_win_streak,
    rank() OVER (
        PARTITION BY season, conference
            ORDER BY conference_wins DESC, conference_losses, wins DESC)::INT AS place
FROM (SELECT *, count(*) FILTER (scored > allowed) OVER (PARTITION BY season, team, run) AS run_wins
    FROM played)
GROUP BY season, team, conference

WITH leads AS (
    SELECT game_id, row_number() OVER (ORDER BY drive_number, play_number, play_id) AS place,
        if(offense = home, offense_score::BIGINT - defense_score,
            defense_score::BIGINT - offense_score) AS home_lead
    FROM latest_plays
    WHERE drive_number IS NOT NULL AND play_number IS NOT NULL AND home_lead IS NOT NULL
        AND offense IN (home, away))
SELECT game_id, count(*) FILTER (sign(home_lead) = -led_before) AS lead_changes,
    greatest(max(home_lead), 0) AS largest_home_lead,
    greatest(-min(home_lead), 0) AS largest_away_lead,
    arg_max(home_lead, place) AS last_home_lead,
    CASE WHEN last_home_lead > 0 THEN largest_away_lead
        WHEN last_home_lead < 0 THEN largest_home_lead END AS comeback
FROM (
    SELECT *, lag(nullif(sign(home_lead), 0) IGNORE NULLS)
        OVER (PARTITION BY game_id ORDER BY place) AS led_before
    FROM leads)
GROUP BY game_id

WITH seasons AS (
    SELECT offense AS team, season, count(*) AS plays,
        avg(coalesce(yards_gained, 0)) AS yards_per_play, avg(is_success::INT) AS success_rate
    FROM latest_plays
    WHERE down IS NOT NULL AND distance IS NOT NULL AND offense IS NOT NULL
    GROUP BY ALL)
SELECT later.*, later.yards_per_play - earlier.yards_per_play AS ypp_change,
    later.success_rate - earlier.success_rate AS success_change
FROM seasons later
LEFT JOIN seasons earlier ON earlier.team = later.team AND earlier.season = later.season - 1

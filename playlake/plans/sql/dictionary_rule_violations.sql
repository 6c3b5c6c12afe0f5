SELECT season, rule, count(*) AS rows_checked, count(*) FILTER (broken) AS violations,
    min(record_id) FILTER (broken) AS first_record_id
FROM (
    SELECT season, record_id,
        game_id IS NULL AS game_id_null,
        play_id IS NULL AS play_id_null,
        down < 1 OR down > 4 AS down_range,
        yardline < 0 OR yardline > 100 AS yardline_range,
        period < 1 AS period_range,
        week < 1 OR week > 15 AS week_range,
        clock.minutes < 0 OR clock.minutes > 15 OR clock.seconds < 0
            OR clock.seconds > 59 AS clock_range,
        play_type IN ('Punt', 'Kickoff', 'Extra Point') AND down IS NOT NULL AS special_teams_down,
        ppa IS NOT NULL AND (down IS NULL OR distance IS NULL) AS ppa_outside_scrimmage
    FROM plays)
    UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (season, record_id))))
GROUP BY ALL

WITH added AS (
    SELECT season, week, run_no AS added_in, yards_gained,
        if(down IS NULL OR distance IS NULL, NULL, (game_id, offense, defense, home = offense))
            AS team_game
    FROM converted_plays JOIN files_by_run USING (object_key)),
entries AS (
    SELECT run_no, season, week, count(*) AS new_files
    FROM play_files JOIN files_by_run USING (object_key)
    GROUP BY ALL)
SELECT run_no, season, week, new_files,
    count(*) FILTER (added_in = run_no) AS new_rows,
    count(DISTINCT team_game) FILTER (added_in = run_no) AS touched_team_games,
    count(DISTINCT team_game) FILTER (added_in <= run_no) AS team_games,
    count(team_game) FILTER (added_in <= run_no) AS scrimmage_plays,
    coalesce(sum(yards_gained) FILTER (added_in <= run_no AND team_game IS NOT NULL), 0)::BIGINT
        AS total_yards
FROM entries LEFT JOIN added USING (season, week)
GROUP BY ALL

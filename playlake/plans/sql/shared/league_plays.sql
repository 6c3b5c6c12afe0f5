-- The pulled teams' own plays, without special teams.
SELECT * FROM latest_plays
WHERE offense IN (SELECT pulled_team FROM plays)
    AND coalesce(play_type NOT IN ('Punt', 'Field Goal', 'Kickoff', 'Extra Point'), true)

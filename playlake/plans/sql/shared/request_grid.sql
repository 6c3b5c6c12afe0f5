-- One request per tracked team, season and week.
SELECT team, season::INT AS season, week::INT AS week,
    'raw/year=' || season || '/week=' || week || '/' || replace(team, ' ', '_') || '_plays.json'
        AS object_key
FROM teams, range(2021, 2026) seasons(season), range(1, 16) weeks(week)
WHERE tracked

WITH traits AS (
    SELECT offense AS team, season, avg((play_type = 'Pass')::INT) AS passing,
        avg(yards_gained) AS gain,
        avg((yards_gained >= 20)::INT) AS big, avg((yards_gained <= 0)::INT) AS stuffed
    FROM latest_plays
    WHERE offense IS NOT NULL AND yards_gained IS NOT NULL AND play_type IN ('Rush', 'Pass')
    GROUP BY ALL
    HAVING count(*) >= 50),
standardized AS (
    SELECT team, season, trait,
        if(min(amount) OVER alike = max(amount) OVER alike, 0,
            (amount - avg(amount) OVER alike) / stddev_pop(amount) OVER alike) AS z
    FROM traits UNPIVOT (amount FOR trait IN (passing, gain, big, stuffed))
    WINDOW alike AS (PARTITION BY trait))
SELECT team, season,
    row_number() OVER (
        PARTITION BY team, season
            ORDER BY round(feature_distance, 9), other_team, other_season)::INT AS neighbor_no,
    other_team, other_season, feature_distance
FROM (
    SELECT own.team, own.season, other.team AS other_team, other.season AS other_season,
        sqrt(sum((own.z - other.z) ** 2)) AS feature_distance
    FROM standardized own JOIN standardized other
        ON own.trait = other.trait AND own.team <> other.team
    GROUP BY ALL)
QUALIFY neighbor_no <= 5

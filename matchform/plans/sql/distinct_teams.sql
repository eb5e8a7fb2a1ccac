-- Every team name of the games snapshot, ranked in binary string order.
WITH names AS (
    SELECT home_team_full_name AS team_name FROM games WHERE home_team_full_name IS NOT NULL
    UNION
    SELECT visitor_team_full_name FROM games WHERE visitor_team_full_name IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY team_name COLLATE "binary") AS INTEGER) AS position, team_name
FROM names

-- uses: team_snapshot
-- Current season ratings in team id order.
SELECT CAST(row_number() OVER (ORDER BY team_id) AS INTEGER) AS position, season, team_id, team_name, season_elo
FROM team_snapshot

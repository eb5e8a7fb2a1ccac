-- uses: team_snapshot
SELECT * FROM team_snapshot

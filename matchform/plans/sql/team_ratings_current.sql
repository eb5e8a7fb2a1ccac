-- uses: team_ratings_current
SELECT * FROM team_ratings_current

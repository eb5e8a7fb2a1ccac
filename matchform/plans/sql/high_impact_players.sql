-- uses: high_impact_players
SELECT * FROM high_impact_players

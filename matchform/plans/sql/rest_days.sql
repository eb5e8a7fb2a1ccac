-- uses: team_game
-- Days since the team's previous game of the same season.
SELECT game_id, team_id, date,
       CAST(date - lag(date) OVER (PARTITION BY team_id, season ORDER BY date, game_id) AS INTEGER) AS days_since_last_game
FROM team_game

-- Games dated in [as_of, as_of + 7 days), as_of = 2024-01-15.
SELECT id AS game_id, date, season, home_team_full_name AS home_team, visitor_team_full_name AS away_team,
       home_team_city AS game_city, postseason AS game_postseason
FROM games
WHERE date >= DATE '2024-01-15' AND date < DATE '2024-01-22'

-- uses: team_game
-- Each upcoming side's team id, by exact team name and season in the team-game history.
WITH s AS (
    SELECT id AS game_id, season, home_team_full_name AS home, visitor_team_full_name AS away
    FROM games WHERE date >= DATE '2024-01-15' AND date < DATE '2024-01-22'
), sides AS (
    SELECT game_id, 'home' AS side, home AS team_name, season FROM s
    UNION ALL
    SELECT game_id, 'away', away, season FROM s
), known AS (
    SELECT team_name, season, min(team_id) AS team_id FROM team_game GROUP BY team_name, season
)
SELECT sides.game_id, sides.side, sides.team_name, sides.season, known.team_id
FROM sides LEFT JOIN known ON known.team_name = sides.team_name AND known.season = sides.season

-- uses: market_home_probability
-- Stored picks and the market's favourites of the games from 2024-01-15 to 2024-01-21.
WITH picks AS (
    SELECT g.id AS game_id, g.date, g.home_team_full_name AS home_team, g.visitor_team_full_name AS away_team,
        CASE p.predicted_winner WHEN g.home_team_full_name THEN 'home' WHEN g.visitor_team_full_name THEN 'away' END AS model_pick,
        coalesce(m.books, 0) AS books, m.mean_fair_home AS market_home,
        CASE WHEN abs(m.mean_fair_home - 0.5) <= 0.000001 THEN NULL
             WHEN m.mean_fair_home > 0.5 THEN 'home' WHEN m.mean_fair_home < 0.5 THEN 'away' END AS market_pick
    FROM games g LEFT JOIN predictions p ON p.game_id = g.id LEFT JOIN market_home_probability m ON m.game_id = g.id
    WHERE g.date >= DATE '2024-01-15' AND g.date < DATE '2024-01-22'
)
SELECT *, model_pick = market_pick AS agree FROM picks

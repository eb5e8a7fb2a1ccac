-- uses: team_ratings_current
-- Wins so far plus the chances of winning the games left, at present ratings.
WITH sides AS (
    SELECT season, date, id, status, home_team_id AS team_id, visitor_team_id AS other_id,
        home_team_full_name AS name, home_team_score > visitor_team_score AS won FROM games
    UNION ALL
    SELECT season, date, id, status, visitor_team_id, home_team_id, visitor_team_full_name,
        visitor_team_score > home_team_score FROM games
), rated AS (
    SELECT s.*, status = 'Final' AS played, 1 / (1 + pow(10, (coalesce(o.elo, 1500) - coalesce(t.elo, 1500)) / 400)) AS chance
    FROM sides s LEFT JOIN team_ratings_current t ON t.team_id = s.team_id
    LEFT JOIN team_ratings_current o ON o.team_id = s.other_id
)
SELECT season, team_id, last(name ORDER BY date, id) AS team_name, count(*) FILTER (WHERE played) AS games_played,
    count(*) FILTER (WHERE played AND won) AS wins, count(*) FILTER (WHERE NOT played) AS games_left,
    count(*) FILTER (WHERE played AND won) + coalesce(sum(chance) FILTER (WHERE NOT played), 0) AS projected_wins
FROM rated GROUP BY season, team_id

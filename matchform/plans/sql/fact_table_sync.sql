-- Games and player rows per date in each fact table.
WITH b AS (
    SELECT date, count(DISTINCT (home_team_id, visitor_team_id)) AS bg, count(DISTINCT player_id) AS br
    FROM box_scores GROUP BY date
), a AS (
    SELECT game_date AS date, count(DISTINCT game_id) AS ag, count(DISTINCT id) AS ar
    FROM advanced_stats GROUP BY game_date
)
SELECT coalesce(b.date, a.date) AS date, coalesce(bg, 0) AS box_games, coalesce(ag, 0) AS advanced_games,
       coalesce(br, 0) AS box_rows, coalesce(ar, 0) AS advanced_rows
FROM b FULL JOIN a ON b.date = a.date

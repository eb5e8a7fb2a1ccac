-- Aliased game cities of the snapshot that have no coordinates, with their number of games.
WITH c AS (
    SELECT coalesce(al.city, g.home_team_city) AS city
    FROM games g LEFT JOIN city_aliases al ON g.home_team_city = al.alias
    WHERE g.home_team_city IS NOT NULL
)
SELECT city, count(*) AS games FROM c WHERE city NOT IN (SELECT city FROM city_coords) GROUP BY city

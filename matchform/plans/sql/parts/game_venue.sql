-- uses: team_game
-- City of each team game: the snapshot's aliased city, else the team's first known home city for home
-- rows, else the home row's city for away rows.
WITH g AS (
    SELECT g.id, coalesce(al.city, g.home_team_city) AS city
    FROM games g LEFT JOIN city_aliases al ON g.home_team_city = al.alias
), t AS (
    SELECT tg.game_id, tg.team_id, tg.is_home_game, tg.season, tg.date, g.city AS game_city
    FROM team_game tg LEFT JOIN g ON g.id = tg.game_id
), hc AS (
    SELECT team_id, first(game_city ORDER BY season, date, game_id) AS home_city
    FROM t WHERE is_home_game AND game_city IS NOT NULL GROUP BY team_id
), s1 AS (
    SELECT t.*, CASE WHEN is_home_game AND game_city IS NULL THEN hc.home_city ELSE game_city END AS c1
    FROM t LEFT JOIN hc ON t.team_id = hc.team_id
), homes AS (
    SELECT game_id, max(c1) AS home_c FROM s1 WHERE is_home_game GROUP BY game_id
)
SELECT s1.game_id, s1.team_id, s1.is_home_game, s1.season, s1.date,
       CASE WHEN NOT s1.is_home_game AND s1.c1 IS NULL THEN homes.home_c ELSE s1.c1 END AS game_city
FROM s1 LEFT JOIN homes ON s1.game_id = homes.game_id

-- uses: team_game
-- Paired games (one home and one away row) in (date, game_id) order: the first floor(0.8 n) 'train', up to
-- floor(0.9 n) 'validation', the rest 'test'; with the home row's result as label.
WITH ok AS (
    SELECT game_id FROM team_game GROUP BY game_id
    HAVING count(*) FILTER (WHERE is_home_game) = 1 AND count(*) FILTER (WHERE NOT is_home_game) = 1
), p AS (
    SELECT game_id, date, game_won AS home_team_won,
           row_number() OVER (ORDER BY date, game_id) - 1 AS pos, count(*) OVER () AS n
    FROM team_game WHERE is_home_game AND game_id IN (SELECT game_id FROM ok)
)
SELECT game_id, date, home_team_won,
       CASE WHEN pos < floor(0.8 * n) THEN 'train' WHEN pos < floor(0.9 * n) THEN 'validation' ELSE 'test' END AS split
FROM p

-- uses: team_game
-- Both sides' rest, streak and trailing scoring form going into each paired game.
WITH ok AS (
    SELECT game_id FROM team_game GROUP BY game_id
    HAVING count(*) FILTER (WHERE is_home_game) = 1 AND count(*) FILTER (WHERE NOT is_home_game) = 1
), t AS (
    SELECT game_id, team_id, date, is_home_game, game_won,
           row_number() OVER (PARTITION BY team_id ORDER BY date, game_id) AS rn,
           CAST(date - lag(date) OVER (PARTITION BY team_id, season ORDER BY date, game_id) AS INTEGER) AS rest,
           avg(team_points) OVER w15 AS tp15,
           avg(point_diff) OVER w15 AS pd15
    FROM team_game
    WINDOW w15 AS (PARTITION BY team_id ORDER BY date, game_id ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
), c AS (
    SELECT *, CASE WHEN lag(game_won) OVER w IS NOT DISTINCT FROM game_won AND rn > 1 THEN 0 ELSE 1 END AS brk
    FROM t WINDOW w AS (PARTITION BY team_id ORDER BY rn)
), g AS (
    SELECT *, sum(brk) OVER (PARTITION BY team_id ORDER BY rn) AS grp FROM c
), p AS (
    SELECT *, row_number() OVER (PARTITION BY team_id, grp ORDER BY rn) AS pos FROM g
), s AS (
    SELECT *, CAST(CASE lag(game_won) OVER w WHEN 1 THEN 1 WHEN 0 THEN -1 END * (lag(pos) OVER w - 1) AS INTEGER) AS streak
    FROM p WINDOW w AS (PARTITION BY team_id ORDER BY rn)
), h AS (SELECT * FROM s WHERE is_home_game AND game_id IN (SELECT game_id FROM ok)),
   a AS (SELECT * FROM s WHERE NOT is_home_game AND game_id IN (SELECT game_id FROM ok))
SELECT h.game_id, h.date, h.team_id AS home_team_id, a.team_id AS away_team_id,
       h.rest AS home_days_since_last_game, a.rest AS away_days_since_last_game,
       h.streak AS home_win_streak, a.streak AS away_win_streak,
       h.tp15 AS home_team_points_rolling15, a.tp15 AS away_team_points_rolling15,
       h.pd15 AS home_point_diff_rolling15, a.pd15 AS away_point_diff_rolling15
FROM h JOIN a ON h.game_id = a.game_id

-- uses: team_game
-- Signed run length of the previous result, one short, per team across seasons.
WITH t AS (
    SELECT game_id, team_id, date, game_won,
           row_number() OVER (PARTITION BY team_id ORDER BY date, game_id) AS rn
    FROM team_game
), c AS (
    SELECT *, CASE WHEN lag(game_won) OVER w IS NOT DISTINCT FROM game_won AND rn > 1 THEN 0 ELSE 1 END AS brk
    FROM t WINDOW w AS (PARTITION BY team_id ORDER BY rn)
), g AS (
    SELECT *, sum(brk) OVER (PARTITION BY team_id ORDER BY rn) AS grp FROM c
), p AS (
    SELECT *, row_number() OVER (PARTITION BY team_id, grp ORDER BY rn) AS pos FROM g
)
SELECT game_id, team_id, date,
       CAST(CASE lag(game_won) OVER w WHEN 1 THEN 1 WHEN 0 THEN -1 END * (lag(pos) OVER w - 1) AS INTEGER) AS win_streak
FROM p WINDOW w AS (PARTITION BY team_id ORDER BY rn)

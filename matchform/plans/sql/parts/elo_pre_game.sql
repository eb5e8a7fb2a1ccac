-- uses: team_game
-- Pre-game all-time and season Elo ratings, one update per game with exactly one home and one away row,
-- folded in (season, date, game_id) order over a list of ratings indexed by team.
WITH RECURSIVE sides AS (
    SELECT game_id FROM team_game GROUP BY game_id
    HAVING count(*) = 2 AND count(*) FILTER (WHERE is_home_game) = 1
), teams AS (
    SELECT team_id, CAST(row_number() OVER (ORDER BY team_id) AS INTEGER) AS k
    FROM (SELECT DISTINCT team_id FROM team_game)
), g AS (
    SELECT h.game_id, h.season, h.date, h.team_id AS home_id, a.team_id AS away_id,
           CASE WHEN h.game_won = 1 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS s, th.k AS hk, ta.k AS ak,
           CAST(row_number() OVER (ORDER BY h.season, h.date, h.game_id) AS INTEGER) AS i
    FROM team_game h
    JOIN team_game a ON h.game_id = a.game_id AND h.is_home_game AND NOT a.is_home_game
    JOIN teams th ON th.team_id = h.team_id
    JOIN teams ta ON ta.team_id = a.team_id
    WHERE h.game_id IN (SELECT game_id FROM sides)
), n AS (
    SELECT count(*) AS t FROM teams
), fold AS (
    SELECT 0 AS i, CAST(NULL AS INTEGER) AS season,
           list_transform(range(t), lambda x: CAST(1500 AS DOUBLE)) AS r, list_transform(range(t), lambda x: CAST(1500 AS DOUBLE)) AS sr
    FROM n
    UNION ALL
    SELECT i, season,
           list_transform(r, lambda x, j: CASE WHEN j = hk THEN x + d WHEN j = ak THEN x - d ELSE x END),
           list_transform(sr0, lambda x, j: CASE WHEN j = hk THEN x + sd WHEN j = ak THEN x - sd ELSE x END)
    FROM (
        SELECT g.i, g.season, g.hk, g.ak, f.r, b.sr0,
               20 * (g.s - 1 / (1 + pow(10, (f.r[g.ak] - f.r[g.hk]) / 400))) AS d,
               20 * (g.s - 1 / (1 + pow(10, (b.sr0[g.ak] - b.sr0[g.hk]) / 400))) AS sd
        FROM fold f
        JOIN g ON g.i = f.i + 1
        CROSS JOIN LATERAL (
            SELECT CASE WHEN f.season IS DISTINCT FROM g.season THEN list_transform(f.sr, lambda x: CAST(1500 AS DOUBLE))
                        ELSE f.sr END AS sr0
        ) b
    )
), pre AS (
    SELECT g.game_id, g.home_id, g.away_id,
           f.r[g.hk] AS h_all, f.r[g.ak] AS a_all,
           CASE WHEN f.season IS DISTINCT FROM g.season THEN CAST(1500 AS DOUBLE) ELSE f.sr[g.hk] END AS h_s,
           CASE WHEN f.season IS DISTINCT FROM g.season THEN CAST(1500 AS DOUBLE) ELSE f.sr[g.ak] END AS a_s
    FROM g JOIN fold f ON f.i = g.i - 1
)
SELECT tg.game_id, tg.team_id, tg.date, tg.season,
       CASE WHEN tg.team_id = pre.home_id THEN h_all WHEN tg.team_id = pre.away_id THEN a_all END AS team_elo,
       CASE WHEN tg.team_id = pre.home_id THEN a_all WHEN tg.team_id = pre.away_id THEN h_all END AS opponent_elo,
       CASE WHEN tg.team_id = pre.home_id THEN h_s WHEN tg.team_id = pre.away_id THEN a_s END AS season_elo,
       CASE WHEN tg.team_id = pre.home_id THEN a_s WHEN tg.team_id = pre.away_id THEN h_s END AS opponent_season_elo
FROM team_game tg LEFT JOIN pre ON tg.game_id = pre.game_id

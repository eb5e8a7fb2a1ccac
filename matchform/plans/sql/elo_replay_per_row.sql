-- uses: team_game
-- Ratings replayed row by row in (season, date, team_id) order: each row with an opponent records both
-- teams' current ratings, then applies its own result to both, so each game is applied twice.
WITH RECURSIVE teams AS (
    SELECT team_id, CAST(row_number() OVER (ORDER BY team_id) AS INTEGER) AS k
    FROM (SELECT DISTINCT team_id FROM team_game)
), opp AS (
    SELECT t.game_id, t.team_id, t.season, t.date,
           CASE WHEN t.game_won = 1 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS s,
           min(o.team_id) AS opponent_id
    FROM team_game t JOIN team_game o ON o.game_id = t.game_id AND o.team_id <> t.team_id
    GROUP BY t.game_id, t.team_id, t.season, t.date, t.game_won
), g AS (
    SELECT opp.*, tk.k AS hk, ok.k AS ak,
           CAST(row_number() OVER (ORDER BY opp.season, opp.date, opp.team_id) AS INTEGER) AS i
    FROM opp JOIN teams tk ON tk.team_id = opp.team_id JOIN teams ok ON ok.team_id = opp.opponent_id
), n AS (
    SELECT count(*) AS t FROM teams
), fold AS (
    SELECT 0 AS i, CAST(NULL AS INTEGER) AS season,
           list_transform(range(t), lambda x: CAST(1500 AS DOUBLE)) AS r,
           list_transform(range(t), lambda x: CAST(1500 AS DOUBLE)) AS sr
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
            SELECT CASE WHEN f.season IS DISTINCT FROM g.season
                        THEN list_transform(f.sr, lambda x: CAST(1500 AS DOUBLE)) ELSE f.sr END AS sr0
        ) b
    )
), pre AS (
    SELECT g.game_id, g.team_id,
           f.r[g.hk] AS team_elo, f.r[g.ak] AS opponent_elo,
           CASE WHEN f.season IS DISTINCT FROM g.season THEN CAST(1500 AS DOUBLE) ELSE f.sr[g.hk] END AS season_elo,
           CASE WHEN f.season IS DISTINCT FROM g.season THEN CAST(1500 AS DOUBLE) ELSE f.sr[g.ak] END
               AS opponent_season_elo
    FROM g JOIN fold f ON f.i = g.i - 1
)
SELECT tg.game_id, tg.team_id, tg.date, tg.season, pre.team_elo, pre.opponent_elo, pre.season_elo,
       pre.opponent_season_elo
FROM team_game tg LEFT JOIN pre ON pre.game_id = tg.game_id AND pre.team_id = tg.team_id

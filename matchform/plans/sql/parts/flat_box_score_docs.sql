-- One flat row per player line of the newest fetch of each landed box-score document.
WITH latest AS (
    SELECT data FROM box_score_docs
    QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY fetched_at DESC) = 1
), games AS (
    SELECT unnest(data) AS g FROM latest
), lines AS (
    SELECT g, g.home_team.full_name AS side_name, unnest(g.home_team.players) AS p FROM games
    UNION ALL
    SELECT g, g.visitor_team.full_name AS side_name, unnest(g.visitor_team.players) AS p FROM games
)
SELECT
    CAST(g.date AS DATE) AS date,
    g.season AS season,
    CASE WHEN regexp_full_match(g.status, '\s*') THEN NULL ELSE g.status END AS status,
    g.home_team.id AS home_team_id,
    CASE WHEN regexp_full_match(g.home_team.full_name, '\s*') THEN NULL ELSE g.home_team.full_name END AS home_team,
    g.visitor_team.id AS visitor_team_id,
    CASE WHEN regexp_full_match(g.visitor_team.full_name, '\s*') THEN NULL ELSE g.visitor_team.full_name END AS visitor_team,
    g.home_team_score AS home_score,
    g.visitor_team_score AS visitor_score,
    p.player.id AS player_id,
    CASE WHEN regexp_full_match(p.player.first_name, '\s*') THEN NULL ELSE p.player.first_name END AS player_first_name,
    CASE WHEN regexp_full_match(p.player.last_name, '\s*') THEN NULL ELSE p.player.last_name END AS player_last_name,
    CASE WHEN regexp_full_match(side_name, '\s*') THEN NULL ELSE side_name END AS team,
    CASE WHEN regexp_full_match(p.min, '\s*') THEN NULL ELSE p.min END AS minutes,
    p.fgm, p.fga, p.fg_pct, p.fg3m, p.fg3a, p.fg3_pct, p.ftm, p.fta, p.ft_pct,
    p.oreb, p.dreb, p.reb, p.ast, p.stl, p.blk, p.turnover, p.pf, p.pts
FROM lines

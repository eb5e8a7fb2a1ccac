-- uses: player_game_wide
-- Injured roster players per team and their summed latest importance.
WITH inj AS (
    SELECT DISTINCT id, team_id FROM active_players WHERE id IN (SELECT player_id FROM player_injuries)
), cnt AS (
    SELECT team_id, count(*) AS c FROM inj WHERE team_id IS NOT NULL GROUP BY team_id
), latest AS (
    SELECT player_id, team_id, player_importance FROM player_game_wide
    WHERE player_id IN (SELECT id FROM inj)
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY date DESC, game_id DESC) = 1
), imp AS (
    SELECT team_id, sum(coalesce(player_importance, 0.0)) AS s FROM latest GROUP BY team_id
)
SELECT coalesce(cnt.team_id, imp.team_id) AS team_id, coalesce(c, 0) AS injured_count,
       coalesce(s, 0.0) AS injured_impact, CAST(trunc(coalesce(s, 0.0)) AS INTEGER) AS injured_impact_int
FROM cnt FULL JOIN imp ON cnt.team_id = imp.team_id

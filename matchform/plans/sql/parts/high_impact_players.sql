-- uses: recent_player_pie
-- 'Yes' for players among the three best by mean pie on any team.
WITH rk AS (
    SELECT player_id,
           CASE WHEN mean_pie IS NOT NULL THEN
               row_number() OVER (PARTITION BY player_team_id ORDER BY mean_pie DESC NULLS LAST, player_id) END AS rnk
    FROM recent_player_pie WHERE player_team_id IS NOT NULL
)
SELECT player_id, CASE WHEN bool_or(coalesce(rnk <= 3, false)) THEN 'Yes' ELSE 'No' END AS high_impact
FROM rk GROUP BY player_id

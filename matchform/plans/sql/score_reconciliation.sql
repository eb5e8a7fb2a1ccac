-- Game sides whose player points differ from the final score.
WITH lines AS (
    SELECT * FROM box_scores QUALIFY row_number() OVER (PARTITION BY date, player_id) = 1
), sides AS (
    SELECT unnest(['home', 'away']) AS side, date, home_team_id, visitor_team_id, home_score, visitor_score, pts,
        CASE WHEN trim(team) = trim(home_team) THEN 'home' WHEN trim(team) = trim(visitor_team) THEN 'away' END AS own
    FROM lines
), summed AS (
    SELECT date, home_team_id, visitor_team_id, side, count(*) FILTER (WHERE own = side) AS players,
        CAST(coalesce(sum(pts) FILTER (WHERE own = side), 0) AS BIGINT) AS player_points,
        max(CASE side WHEN 'home' THEN home_score ELSE visitor_score END) AS final_score
    FROM sides GROUP BY ALL
)
SELECT *, CAST(final_score - player_points AS INTEGER) AS missing_points FROM summed
WHERE final_score IS NOT NULL AND player_points <> final_score

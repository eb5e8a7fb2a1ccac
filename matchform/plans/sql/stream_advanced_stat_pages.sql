-- Final state of the streamed advanced-stats ingest: one row per record id over all landed pages.
WITH recs AS (
    SELECT unnest(data) AS r FROM advanced_stat_pages
)
SELECT DISTINCT r.id AS id, r.player.id AS player_id, r.team.id AS team_id, r.game.id AS game_id,
       CAST(r.game.date AS DATE) AS game_date, r.game.season AS game_season,
       CASE WHEN isnan(r.pie) THEN NULL ELSE r.pie END AS pie,
       CASE WHEN isnan(r.usage_percentage) THEN NULL ELSE r.usage_percentage END AS usage_percentage,
       CASE WHEN isnan(r.net_rating) THEN NULL ELSE r.net_rating END AS net_rating
FROM recs

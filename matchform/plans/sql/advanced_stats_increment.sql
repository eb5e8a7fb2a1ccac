-- Landed advanced-stat records (one fetch per cursor) flattened one level, dated after the high-water
-- mark through the day before as_of (2024-01-15).
WITH hwm AS (
    SELECT CAST(greatest((SELECT max(date) FROM box_scores), (SELECT max(game_date) FROM advanced_stats))
                + INTERVAL 1 DAY AS DATE) AS next_date
), pages AS (
    SELECT data FROM advanced_stat_pages
    QUALIFY row_number() OVER (PARTITION BY cursor ORDER BY fetched_at DESC, page_id DESC) = 1
), recs AS (
    SELECT unnest(data) AS r FROM pages
), flat AS (
    SELECT r.id AS id, r.player.id AS player_id,
       CASE WHEN regexp_full_match(r.player.first_name, '\s*') THEN NULL ELSE r.player.first_name END AS player_first_name,
       CASE WHEN regexp_full_match(r.player.last_name, '\s*') THEN NULL ELSE r.player.last_name END AS player_last_name,
       CASE WHEN regexp_full_match(r.player.position, '\s*') THEN NULL ELSE r.player.position END AS player_position,
       r.player.team_id AS player_team_id, r.team.id AS team_id,
       CASE WHEN regexp_full_match(r.team.full_name, '\s*') THEN NULL ELSE r.team.full_name END AS team_full_name,
       r.game.id AS game_id, CAST(r.game.date AS DATE) AS game_date, r.game.season AS game_season,
       CASE WHEN regexp_full_match(r.game.status, '\s*') THEN NULL ELSE r.game.status END AS game_status, r.game.period AS game_period,
       r.game.postseason AS game_postseason, r.game.home_team_id AS game_home_team_id,
       r.game.visitor_team_id AS game_visitor_team_id, r.game.home_team_score AS game_home_team_score,
       r.game.visitor_team_score AS game_visitor_team_score,
       CASE WHEN isnan(r.pie) THEN NULL ELSE r.pie END AS pie,
       CASE WHEN isnan(r.pace) THEN NULL ELSE r.pace END AS pace,
       CASE WHEN isnan(r.assist_percentage) THEN NULL ELSE r.assist_percentage END AS assist_percentage,
       CASE WHEN isnan(r.assist_ratio) THEN NULL ELSE r.assist_ratio END AS assist_ratio,
       CASE WHEN isnan(r.assist_to_turnover) THEN NULL ELSE r.assist_to_turnover END AS assist_to_turnover,
       CASE WHEN isnan(r.defensive_rating) THEN NULL ELSE r.defensive_rating END AS defensive_rating,
       CASE WHEN isnan(r.defensive_rebound_percentage) THEN NULL ELSE r.defensive_rebound_percentage END AS defensive_rebound_percentage,
       CASE WHEN isnan(r.effective_field_goal_percentage) THEN NULL ELSE r.effective_field_goal_percentage END AS effective_field_goal_percentage,
       CASE WHEN isnan(r.net_rating) THEN NULL ELSE r.net_rating END AS net_rating,
       CASE WHEN isnan(r.offensive_rating) THEN NULL ELSE r.offensive_rating END AS offensive_rating,
       CASE WHEN isnan(r.offensive_rebound_percentage) THEN NULL ELSE r.offensive_rebound_percentage END AS offensive_rebound_percentage,
       CASE WHEN isnan(r.rebound_percentage) THEN NULL ELSE r.rebound_percentage END AS rebound_percentage,
       CASE WHEN isnan(r.true_shooting_percentage) THEN NULL ELSE r.true_shooting_percentage END AS true_shooting_percentage,
       CASE WHEN isnan(r.turnover_ratio) THEN NULL ELSE r.turnover_ratio END AS turnover_ratio,
       CASE WHEN isnan(r.usage_percentage) THEN NULL ELSE r.usage_percentage END AS usage_percentage
    FROM recs
)
SELECT flat.* FROM flat, hwm
WHERE (hwm.next_date IS NULL OR game_date >= hwm.next_date) AND game_date <= DATE '2024-01-14'

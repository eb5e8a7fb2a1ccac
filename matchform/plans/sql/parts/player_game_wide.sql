-- Player-game rows with every column the team roll-up needs: box-score lines (one per date and
-- player) left-joined to advanced stats, absences flagged, idle rows dropped, trailing form and
-- importance from the metrics as joined, ids recovered, then zero fills.
WITH lines AS (
    SELECT * EXCLUDE (minutes, fetched_at, fg_pct, fg3_pct, ft_pct),
        CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END AS fg_pct,
        CASE WHEN isnan(fg3_pct) THEN NULL ELSE fg3_pct END AS fg3_pct,
        CASE WHEN isnan(ft_pct) THEN NULL ELSE ft_pct END AS ft_pct,
        CASE
            WHEN len(string_split(trim(minutes), ':')) = 2
                 AND TRY_CAST(trim(split_part(trim(minutes), ':', 1)) AS BIGINT) IS NOT NULL
                 AND TRY_CAST(trim(split_part(trim(minutes), ':', 2)) AS BIGINT) IS NOT NULL
                THEN CAST(trim(split_part(trim(minutes), ':', 1)) AS BIGINT)
                     + CAST(trim(split_part(trim(minutes), ':', 2)) AS BIGINT) / 60.0
            WHEN TRY_CAST(trim(minutes) AS DOUBLE) IS NOT NULL THEN CAST(trim(minutes) AS DOUBLE)
            ELSE 0.0
        END AS minutes
    FROM box_scores
    QUALIFY row_number() OVER (PARTITION BY date, player_id ORDER BY fetched_at) = 1
), adv AS (
    SELECT player_id, game_date, game_home_team_id, game_visitor_team_id, game_id, team_id,
        CASE WHEN isnan(pie) THEN NULL ELSE pie END AS pie,
        CASE WHEN isnan(pace) THEN NULL ELSE pace END AS pace,
        CASE WHEN isnan(assist_percentage) THEN NULL ELSE assist_percentage END AS assist_percentage,
        CASE WHEN isnan(assist_ratio) THEN NULL ELSE assist_ratio END AS assist_ratio,
        CASE WHEN isnan(assist_to_turnover) THEN NULL ELSE assist_to_turnover END AS assist_to_turnover,
        CASE WHEN isnan(defensive_rating) THEN NULL ELSE defensive_rating END AS defensive_rating,
        CASE WHEN isnan(defensive_rebound_percentage) THEN NULL ELSE defensive_rebound_percentage END AS defensive_rebound_percentage,
        CASE WHEN isnan(effective_field_goal_percentage) THEN NULL ELSE effective_field_goal_percentage END AS effective_field_goal_percentage,
        CASE WHEN isnan(net_rating) THEN NULL ELSE net_rating END AS net_rating,
        CASE WHEN isnan(offensive_rating) THEN NULL ELSE offensive_rating END AS offensive_rating,
        CASE WHEN isnan(offensive_rebound_percentage) THEN NULL ELSE offensive_rebound_percentage END AS offensive_rebound_percentage,
        CASE WHEN isnan(rebound_percentage) THEN NULL ELSE rebound_percentage END AS rebound_percentage,
        CASE WHEN isnan(true_shooting_percentage) THEN NULL ELSE true_shooting_percentage END AS true_shooting_percentage,
        CASE WHEN isnan(turnover_ratio) THEN NULL ELSE turnover_ratio END AS turnover_ratio,
        CASE WHEN isnan(usage_percentage) THEN NULL ELSE usage_percentage END AS usage_percentage
    FROM advanced_stats
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
), joined AS (
    SELECT l.*, a.game_id AS j_game_id, a.team_id AS j_team_id, a.pie, a.pace, a.assist_percentage, a.assist_ratio, a.assist_to_turnover, a.defensive_rating, a.defensive_rebound_percentage, a.effective_field_goal_percentage, a.net_rating, a.offensive_rating, a.offensive_rebound_percentage, a.rebound_percentage, a.true_shooting_percentage, a.turnover_ratio, a.usage_percentage,
        avg(l.minutes) OVER (PARTITION BY l.player_id, l.season) AS season_mean_minutes
    FROM lines l LEFT JOIN adv a
      ON l.player_id = a.player_id AND l.date = a.game_date
     AND l.home_team_id = a.game_home_team_id AND l.visitor_team_id = a.game_visitor_team_id
), kept AS (
    SELECT *, (minutes = 0 AND season_mean_minutes > 5) AS is_absent
    FROM joined
    WHERE minutes <> 0 OR season_mean_minutes > 5
), rolled AS (
    SELECT *,
        avg(minutes) OVER w AS minutes_rolling15,
        avg(pie) OVER w AS pie_rolling15,
        avg(usage_percentage) OVER w AS usage_percentage_rolling15,
        avg(net_rating) OVER w AS net_rating_rolling15,
        avg(pts) OVER w AS pts_rolling15
    FROM kept
    WINDOW w AS (PARTITION BY player_id ORDER BY date, j_game_id ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
), recovered AS (
    SELECT *,
        coalesce(j_game_id, max(j_game_id) OVER (PARTITION BY date, home_team_id, visitor_team_id)) AS game_id,
        coalesce(j_team_id, CASE WHEN team = home_team THEN home_team_id
                                 WHEN team = visitor_team THEN visitor_team_id END) AS team_id,
        (j_game_id IS NOT NULL AND j_team_id IS NOT NULL) AS joined_ids,
        0.4 * minutes_rolling15 + 0.2 * pie_rolling15 + 0.15 * usage_percentage_rolling15
            + 0.15 * net_rating_rolling15 + 0.1 * pts_rolling15 AS player_importance
    FROM rolled
)
SELECT * EXCLUDE (fg_pct, fg3_pct, ft_pct, pie, pace, assist_percentage, assist_ratio, assist_to_turnover, defensive_rating, defensive_rebound_percentage, effective_field_goal_percentage, net_rating, offensive_rating, offensive_rebound_percentage, rebound_percentage, true_shooting_percentage, turnover_ratio, usage_percentage),
    coalesce(fg_pct, 0.0) AS fg_pct,
    coalesce(fg3_pct, 0.0) AS fg3_pct,
    coalesce(ft_pct, 0.0) AS ft_pct,
    CASE WHEN minutes = 0 THEN coalesce(pie, 0.0) ELSE pie END AS pie,
    CASE WHEN minutes = 0 THEN coalesce(pace, 0.0) ELSE pace END AS pace,
    CASE WHEN minutes = 0 THEN coalesce(assist_percentage, 0.0) ELSE assist_percentage END AS assist_percentage,
    CASE WHEN minutes = 0 THEN coalesce(assist_ratio, 0.0) ELSE assist_ratio END AS assist_ratio,
    CASE WHEN minutes = 0 THEN coalesce(assist_to_turnover, 0.0) ELSE assist_to_turnover END AS assist_to_turnover,
    CASE WHEN minutes = 0 THEN coalesce(defensive_rating, 0.0) ELSE defensive_rating END AS defensive_rating,
    CASE WHEN minutes = 0 THEN coalesce(defensive_rebound_percentage, 0.0) ELSE defensive_rebound_percentage END AS defensive_rebound_percentage,
    CASE WHEN minutes = 0 THEN coalesce(effective_field_goal_percentage, 0.0) ELSE effective_field_goal_percentage END AS effective_field_goal_percentage,
    CASE WHEN minutes = 0 THEN coalesce(net_rating, 0.0) ELSE net_rating END AS net_rating,
    CASE WHEN minutes = 0 THEN coalesce(offensive_rating, 0.0) ELSE offensive_rating END AS offensive_rating,
    CASE WHEN minutes = 0 THEN coalesce(offensive_rebound_percentage, 0.0) ELSE offensive_rebound_percentage END AS offensive_rebound_percentage,
    CASE WHEN minutes = 0 THEN coalesce(rebound_percentage, 0.0) ELSE rebound_percentage END AS rebound_percentage,
    CASE WHEN minutes = 0 THEN coalesce(true_shooting_percentage, 0.0) ELSE true_shooting_percentage END AS true_shooting_percentage,
    CASE WHEN minutes = 0 THEN coalesce(turnover_ratio, 0.0) ELSE turnover_ratio END AS turnover_ratio,
    CASE WHEN minutes = 0 THEN coalesce(usage_percentage, 0.0) ELSE usage_percentage END AS usage_percentage
FROM recovered

-- uses: team_game
-- Trailing 15-game means of each team's game aggregates, per team across seasons.
SELECT game_id, team_id,
       avg(pts) OVER w AS pts_rolling15,
       avg(pie) OVER w AS pie_rolling15,
       avg(field_goals_made) OVER w AS field_goals_made_rolling15,
       avg(field_goals_attempted) OVER w AS field_goals_attempted_rolling15,
       avg(three_pointers_made) OVER w AS three_pointers_made_rolling15,
       avg(three_pointers_attempted) OVER w AS three_pointers_attempted_rolling15,
       avg(free_throws_made) OVER w AS free_throws_made_rolling15,
       avg(free_throws_attempted) OVER w AS free_throws_attempted_rolling15,
       avg(oreb) OVER w AS oreb_rolling15,
       avg(dreb) OVER w AS dreb_rolling15,
       avg(reb) OVER w AS reb_rolling15,
       avg(ast) OVER w AS ast_rolling15,
       avg(stl) OVER w AS stl_rolling15,
       avg(blk) OVER w AS blk_rolling15,
       avg(turnover) OVER w AS turnover_rolling15,
       avg(pf) OVER w AS pf_rolling15,
       avg(field_goal_percentage) OVER w AS field_goal_percentage_rolling15,
       avg(three_point_percentage) OVER w AS three_point_percentage_rolling15,
       avg(free_throw_percentage) OVER w AS free_throw_percentage_rolling15,
       avg(effective_field_goal_percentage) OVER w AS effective_field_goal_percentage_rolling15,
       avg(true_shooting_percentage) OVER w AS true_shooting_percentage_rolling15,
       avg(pace) OVER w AS pace_rolling15,
       avg(assist_percentage) OVER w AS assist_percentage_rolling15,
       avg(assist_ratio) OVER w AS assist_ratio_rolling15,
       avg(assist_to_turnover) OVER w AS assist_to_turnover_rolling15,
       avg(offensive_rating) OVER w AS offensive_rating_rolling15,
       avg(defensive_rating) OVER w AS defensive_rating_rolling15,
       avg(net_rating) OVER w AS net_rating_rolling15,
       avg(offensive_rebound_percentage) OVER w AS offensive_rebound_percentage_rolling15,
       avg(defensive_rebound_percentage) OVER w AS defensive_rebound_percentage_rolling15,
       avg(rebound_percentage) OVER w AS rebound_percentage_rolling15,
       avg(turnover_ratio) OVER w AS turnover_ratio_rolling15,
       avg(usage_percentage) OVER w AS usage_percentage_rolling15,
       avg(team_points) OVER w AS team_points_rolling15,
       avg(point_diff) OVER w AS point_diff_rolling15
FROM team_game
WINDOW w AS (PARTITION BY team_id ORDER BY date, game_id ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)

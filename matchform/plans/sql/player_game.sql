-- uses: player_game_wide
-- Cleaned player-game rows.
SELECT date, season, game_id, team_id, player_id, home_team_id, visitor_team_id, minutes, is_absent, pts,
       fg_pct, pie, pace, usage_percentage, net_rating
FROM player_game_wide

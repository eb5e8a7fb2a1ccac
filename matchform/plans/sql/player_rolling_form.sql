-- uses: player_game_wide
-- Trailing 15-game means of each player's form, from the metrics as joined.
SELECT date, player_id, game_id, minutes_rolling15, pie_rolling15, usage_percentage_rolling15,
       net_rating_rolling15, pts_rolling15
FROM player_game_wide

-- uses: player_game_wide
-- Weighted sum of a player's trailing form.
SELECT date, player_id, game_id, player_importance FROM player_game_wide

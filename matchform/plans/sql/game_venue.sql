-- uses: game_venue
SELECT game_id, team_id, is_home_game, game_city FROM game_venue

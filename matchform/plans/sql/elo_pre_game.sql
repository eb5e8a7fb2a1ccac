-- uses: elo_pre_game
SELECT * FROM elo_pre_game

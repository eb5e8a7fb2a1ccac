-- uses: team_game, elo_pre_game, chronological_split
-- Validation and test games scored by the pre-game Elo expectation of a home win.
SELECT s.game_id, s.split, s.home_team_won,
       1 / (1 + pow(10, (ea.team_elo - eh.team_elo) / 400)) AS score
FROM chronological_split s
JOIN team_game h ON h.game_id = s.game_id AND h.is_home_game
JOIN team_game a ON a.game_id = s.game_id AND NOT a.is_home_game
JOIN elo_pre_game eh ON eh.game_id = h.game_id AND eh.team_id = h.team_id
JOIN elo_pre_game ea ON ea.game_id = a.game_id AND ea.team_id = a.team_id
WHERE s.split <> 'train'

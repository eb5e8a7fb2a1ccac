-- uses: team_game, win_streak, elo_pre_game, season_day
-- Each team's row of its latest played game, with the ratings stored on that row.
SELECT tg.game_id, tg.date, tg.season, tg.team_id, tg.team_name, tg.is_home_game, tg.game_postseason,
       tg.game_won, w.win_streak, e.team_elo, e.opponent_elo, e.season_elo, e.opponent_season_elo,
       s.time_in_season
FROM team_game tg
JOIN win_streak w ON w.game_id = tg.game_id AND w.team_id = tg.team_id
JOIN elo_pre_game e ON e.game_id = tg.game_id AND e.team_id = tg.team_id
JOIN season_day s ON s.game_id = tg.game_id AND s.team_id = tg.team_id
WHERE tg.game_won IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tg.team_id ORDER BY tg.date DESC, tg.game_id DESC) = 1

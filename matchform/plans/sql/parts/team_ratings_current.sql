-- uses: team_game, elo_pre_game
-- Ratings after all played games: each team's last rated game's pre-game rating plus that game's update.
WITH r AS (
    SELECT tg.game_id, tg.team_id, tg.season, tg.date, tg.is_home_game,
           max(CASE WHEN tg.is_home_game THEN CASE WHEN tg.game_won = 1 THEN 1.0 ELSE 0.0 END END)
               OVER (PARTITION BY tg.game_id) AS s_home,
           e.team_elo, e.opponent_elo, e.season_elo, e.opponent_season_elo
    FROM team_game tg JOIN elo_pre_game e ON e.game_id = tg.game_id AND e.team_id = tg.team_id
), post AS (
    SELECT *,
        CASE WHEN is_home_game
             THEN team_elo + 20 * (s_home - 1 / (1 + pow(10, (opponent_elo - team_elo) / 400)))
             ELSE team_elo - 20 * (s_home - 1 / (1 + pow(10, (team_elo - opponent_elo) / 400))) END AS elo_after,
        CASE WHEN is_home_game
             THEN season_elo + 20 * (s_home - 1 / (1 + pow(10, (opponent_season_elo - season_elo) / 400)))
             ELSE season_elo - 20 * (s_home - 1 / (1 + pow(10, (season_elo - opponent_season_elo) / 400))) END
             AS season_elo_after
    FROM r WHERE team_elo IS NOT NULL
), latest_season AS (
    SELECT team_id, max(season) AS season FROM team_game GROUP BY team_id
), overall AS (
    SELECT team_id, count(*) AS games_rated,
           last(elo_after ORDER BY season, date, game_id) AS elo
    FROM post GROUP BY team_id
), in_season AS (
    SELECT p.team_id, last(p.season_elo_after ORDER BY p.date, p.game_id) AS season_elo
    FROM post p JOIN latest_season l ON p.team_id = l.team_id AND p.season = l.season
    GROUP BY p.team_id
)
SELECT l.team_id, l.season, coalesce(o.elo, CAST(1500 AS DOUBLE)) AS elo,
       coalesce(s.season_elo, CAST(1500 AS DOUBLE)) AS season_elo, coalesce(o.games_rated, 0) AS games_rated
FROM latest_season l
LEFT JOIN overall o ON o.team_id = l.team_id
LEFT JOIN in_season s ON s.team_id = l.team_id

-- Wins, losses and point differential per season and team, over games with both scores.
-- uses: team_game
SELECT season, team_id, arg_max(team_name, (date, game_id)) FILTER (WHERE team_name IS NOT NULL) AS team_name,
       count(*) AS games, count(*) FILTER (WHERE game_won = 1) AS wins, count(*) FILTER (WHERE game_won <> 1) AS losses,
       avg(game_won) AS win_share,
       CAST(sum(CASE WHEN game_won = 1 THEN point_diff ELSE -point_diff END) AS BIGINT) AS point_differential
FROM team_game WHERE point_diff IS NOT NULL GROUP BY season, team_id

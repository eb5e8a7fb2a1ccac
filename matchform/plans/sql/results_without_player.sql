-- uses: player_game_wide, team_game
-- Results of a player's team in games with the player and in games missed, where any was missed.
SELECT p.season, p.team_id, p.player_id,
    count(*) FILTER (WHERE NOT is_absent) AS games_with,
    count(*) FILTER (WHERE NOT is_absent AND game_won = 1) AS wins_with,
    avg(CASE WHEN game_won = 1 THEN point_diff ELSE -point_diff END) FILTER (WHERE NOT is_absent) AS margin_with,
    count(*) FILTER (WHERE is_absent) AS games_without,
    count(*) FILTER (WHERE is_absent AND game_won = 1) AS wins_without,
    avg(CASE WHEN game_won = 1 THEN point_diff ELSE -point_diff END) FILTER (WHERE is_absent) AS margin_without
FROM player_game_wide p JOIN team_game t ON p.game_id = t.game_id AND p.team_id = t.team_id
WHERE point_diff IS NOT NULL
GROUP BY p.season, p.team_id, p.player_id
HAVING count(*) FILTER (WHERE is_absent) > 0

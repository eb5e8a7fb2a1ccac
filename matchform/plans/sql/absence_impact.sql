-- uses: player_game_wide
-- Absent regular players per team and game and the importance they carried.
SELECT game_id, team_id,
       count(*) FILTER (WHERE is_absent) AS absent_players,
       coalesce(sum(player_importance) FILTER (WHERE is_absent AND joined_ids), 0.0) AS team_absent_impact
FROM player_game_wide
WHERE game_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY game_id, team_id

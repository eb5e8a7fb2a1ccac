-- uses: high_impact_players
-- Injured roster players with team, status, return and high-impact flag.
SELECT i.player_id, i.player_first_name AS first_name, i.player_last_name AS last_name,
       coalesce(a.team_full_name, 'Unknown') AS team, i.player_position AS position,
       i.status, i.return_date, coalesce(h.high_impact, 'No') AS high_impact
FROM player_injuries i JOIN active_players a ON i.player_id = a.id
LEFT JOIN high_impact_players h ON h.player_id = i.player_id

-- Mean pie per (player_team_id, player_id) over the latest two seasons, repeated rows once.
WITH d AS (
    SELECT DISTINCT * FROM advanced_stats
    WHERE game_season >= (SELECT max(game_season) - 1 FROM advanced_stats)
)
SELECT player_team_id, player_id, count(*) AS games,
       avg(CASE WHEN isnan(pie) THEN NULL ELSE pie END) AS mean_pie
FROM d GROUP BY player_team_id, player_id

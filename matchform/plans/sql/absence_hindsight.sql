-- uses: absence_flags
-- Absence flags that the player's earlier games of the season don't bear out, or miss.
WITH judged AS (
    SELECT f.*, (SELECT avg(e.minutes) FROM absence_flags e
        WHERE e.player_id = f.player_id AND e.season = f.season AND e.date < f.date) AS earlier_mean_minutes
    FROM absence_flags f
)
SELECT date, season, player_id, season_mean_minutes, earlier_mean_minutes, is_absent,
    minutes = 0 AND coalesce(earlier_mean_minutes > 5, false) AS absent_by_then
FROM judged WHERE is_absent <> (minutes = 0 AND coalesce(earlier_mean_minutes > 5, false))

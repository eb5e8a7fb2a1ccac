-- uses: absence_flags
-- Runs of lines with an absence, per player and season, and the date of the next line after each.
WITH marked AS (
    SELECT *, lag(is_absent) OVER w AS before, lead(date) OVER w AS next FROM absence_flags
    WINDOW w AS (PARTITION BY player_id, season ORDER BY date)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE is_absent AND before IS DISTINCT FROM true)
        OVER (PARTITION BY player_id, season ORDER BY date) AS spell
    FROM marked
)
SELECT player_id, season, min(date) AS first_missed, max(date) AS last_missed, count(*) AS games_missed,
    CASE WHEN max(next) > max(date) THEN max(next) END AS returned
FROM numbered WHERE is_absent GROUP BY player_id, season, spell

-- Per game date, rows that arrived more than one UTC day after the game.
WITH b AS (
    SELECT date, CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER) AS delay FROM box_scores
)
SELECT date, count(*) FILTER (WHERE delay > 1) AS late_rows, count(*) AS total_rows, max(delay) AS max_delay_days
FROM b GROUP BY date HAVING count(*) FILTER (WHERE delay > 1) > 0

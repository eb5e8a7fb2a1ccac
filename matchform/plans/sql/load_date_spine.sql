-- Dates from the high-water mark through the day before as_of (2024-01-15).
WITH h AS (
    SELECT CAST(greatest((SELECT max(date) FROM box_scores), (SELECT max(game_date) FROM advanced_stats))
                + INTERVAL 1 DAY AS DATE) AS nd
), s AS (
    SELECT coalesce(nd, least((SELECT min(date) FROM box_scores), (SELECT min(game_date) FROM advanced_stats))) AS start
    FROM h
)
SELECT CAST(d AS DATE) AS load_date
FROM (SELECT unnest(generate_series(CAST(start AS TIMESTAMP), TIMESTAMP '2024-01-14', INTERVAL 1 DAY)) AS d
      FROM s WHERE start IS NOT NULL)

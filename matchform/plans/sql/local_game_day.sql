-- New York calendar day of each distinct arrival instant.
SELECT DISTINCT fetched_at, CAST(fetched_at AT TIME ZONE 'America/New_York' AS DATE) AS local_date FROM box_scores

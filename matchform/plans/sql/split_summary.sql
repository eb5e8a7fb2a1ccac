-- uses: chronological_split
-- Size and date range of each split.
SELECT split, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM chronological_split GROUP BY split

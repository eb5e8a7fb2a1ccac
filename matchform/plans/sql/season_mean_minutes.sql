-- Games and mean minutes per player and season, zero-minute games included.
WITH lines AS (
    SELECT season, player_id,
        CASE
            WHEN len(string_split(trim(minutes), ':')) = 2
                 AND TRY_CAST(trim(split_part(trim(minutes), ':', 1)) AS BIGINT) IS NOT NULL
                 AND TRY_CAST(trim(split_part(trim(minutes), ':', 2)) AS BIGINT) IS NOT NULL
                THEN CAST(trim(split_part(trim(minutes), ':', 1)) AS BIGINT)
                     + CAST(trim(split_part(trim(minutes), ':', 2)) AS BIGINT) / 60.0
            WHEN TRY_CAST(trim(minutes) AS DOUBLE) IS NOT NULL THEN CAST(trim(minutes) AS DOUBLE)
            ELSE 0.0
        END AS minutes
    FROM box_scores
    QUALIFY row_number() OVER (PARTITION BY date, player_id ORDER BY fetched_at) = 1
)
SELECT season, player_id, count(*) AS games, avg(minutes) AS mean_minutes FROM lines GROUP BY season, player_id

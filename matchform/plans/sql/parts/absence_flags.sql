-- Zero-minute lines of players whose season mean minutes exceed 5.
WITH lines AS (
    SELECT date, season, player_id,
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
), m AS (
    SELECT *, avg(minutes) OVER (PARTITION BY player_id, season) AS season_mean_minutes FROM lines
)
SELECT date, season, player_id, minutes, season_mean_minutes,
       (minutes = 0 AND season_mean_minutes > 5) AS is_absent
FROM m

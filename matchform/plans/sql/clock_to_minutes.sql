-- Minutes from clock text: "M:S" with two integer parts, a plain number, or 0.
SELECT date, player_id, minutes AS minutes_text,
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

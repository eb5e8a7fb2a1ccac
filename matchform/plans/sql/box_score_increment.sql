-- uses: flat_box_score_docs
-- Flattened landed box scores dated after the high-water mark through the day before as_of (2024-01-15).
WITH hwm AS (
    SELECT CAST(greatest((SELECT max(date) FROM box_scores), (SELECT max(game_date) FROM advanced_stats))
                + INTERVAL 1 DAY AS DATE) AS next_date
)
SELECT date, season, status, home_team_id, home_team, visitor_team_id, visitor_team, home_score, visitor_score,
       player_id, player_first_name, player_last_name, team,
       CASE
            WHEN len(string_split(trim(minutes), ':')) = 2
                 AND TRY_CAST(trim(split_part(trim(minutes), ':', 1)) AS BIGINT) IS NOT NULL
                 AND TRY_CAST(trim(split_part(trim(minutes), ':', 2)) AS BIGINT) IS NOT NULL
                THEN CAST(trim(split_part(trim(minutes), ':', 1)) AS BIGINT)
                     + CAST(trim(split_part(trim(minutes), ':', 2)) AS BIGINT) / 60.0
            WHEN TRY_CAST(trim(minutes) AS DOUBLE) IS NOT NULL THEN CAST(trim(minutes) AS DOUBLE)
            ELSE 0.0
        END AS minutes,
       fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb, ast, stl, blk, turnover, pf, pts
FROM flat_box_score_docs, hwm
WHERE (hwm.next_date IS NULL OR date >= hwm.next_date) AND date <= DATE '2024-01-14'

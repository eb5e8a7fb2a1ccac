-- One row per (date, player_id), blank text as NULL, minutes numeric, fetched_at dropped.
SELECT date, season, CASE WHEN regexp_full_match(status, '\s*') THEN NULL ELSE status END AS status, home_team_id, CASE WHEN regexp_full_match(home_team, '\s*') THEN NULL ELSE home_team END AS home_team,
       visitor_team_id, CASE WHEN regexp_full_match(visitor_team, '\s*') THEN NULL ELSE visitor_team END AS visitor_team, home_score, visitor_score, player_id,
       CASE WHEN regexp_full_match(player_first_name, '\s*') THEN NULL ELSE player_first_name END AS player_first_name, CASE WHEN regexp_full_match(player_last_name, '\s*') THEN NULL ELSE player_last_name END AS player_last_name,
       CASE WHEN regexp_full_match(team, '\s*') THEN NULL ELSE team END AS team,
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
FROM box_scores
QUALIFY row_number() OVER (PARTITION BY date, player_id ORDER BY fetched_at) = 1

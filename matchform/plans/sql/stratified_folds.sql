-- uses: chronological_split
-- Three folds over the train split: of each label, as many rows as that label holds at positions f, f+3, ...
-- of the sorted label list, handed out in (date, game_id) order in consecutive blocks.
WITH train AS (
    SELECT * FROM chronological_split WHERE split = 'train'
), labs AS (
    SELECT home_team_won AS lab, count(*) AS c FROM train GROUP BY home_team_won
), starts AS (
    SELECT lab, c, coalesce(sum(c) OVER (ORDER BY lab ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
    FROM labs
), slots AS (
    SELECT starts.lab, i % 3 AS fold
    FROM starts JOIN range((SELECT count(*) FROM train)) t(i) ON i >= starts.s AND i < starts.s + starts.c
), sizes AS (
    SELECT lab, fold, count(*) AS n FROM slots GROUP BY lab, fold
), bounds AS (
    SELECT lab, fold, sum(n) OVER (PARTITION BY lab ORDER BY fold) AS upto FROM sizes
), ranked AS (
    SELECT game_id, home_team_won,
           row_number() OVER (PARTITION BY home_team_won ORDER BY date, game_id) - 1 AS r
    FROM train
)
SELECT game_id, home_team_won,
       CAST((SELECT min(b.fold) FROM bounds b WHERE b.lab = ranked.home_team_won AND ranked.r < b.upto) AS INTEGER) AS fold
FROM ranked

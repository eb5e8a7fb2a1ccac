-- uses: elo_scored
-- Probability that a random home win scores above a random home loss (ties count half), per split.
WITH splits AS (
    SELECT DISTINCT split FROM elo_scored
), pairs AS (
    SELECT p.split, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
    FROM elo_scored p JOIN elo_scored n ON p.split = n.split AND p.home_team_won = 1 AND n.home_team_won = 0
    GROUP BY p.split
)
SELECT splits.split, CAST(pairs.auc AS DOUBLE) AS auc FROM splits LEFT JOIN pairs ON pairs.split = splits.split

-- uses: elo_scored
-- Accuracy, and precision, recall and F1 of class 1, of the Elo score on validation and test.
WITH c AS (
    SELECT split,
           count(*) AS n,
           count(*) FILTER (WHERE score > 0.5 AND home_team_won = 1) AS tp,
           count(*) FILTER (WHERE score > 0.5 AND home_team_won <> 1) AS fp,
           count(*) FILTER (WHERE NOT score > 0.5 AND home_team_won = 1) AS fn,
           count(*) FILTER (WHERE NOT score > 0.5 AND home_team_won <> 1) AS tn
    FROM elo_scored GROUP BY split
), m AS (
    SELECT split,
           CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
    FROM c
)
SELECT split, CAST(accuracy AS DOUBLE) AS accuracy, CAST(precision AS DOUBLE) AS precision,
       CAST(recall AS DOUBLE) AS recall,
       CAST(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS DOUBLE) AS f1
FROM m

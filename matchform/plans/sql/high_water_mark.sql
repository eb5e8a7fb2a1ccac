-- Next date to load: the later of the two fact tables' newest dates, plus one day.
WITH b AS (SELECT max(date) AS m FROM box_scores),
     a AS (SELECT max(game_date) AS m FROM advanced_stats)
SELECT CAST(greatest(b.m, a.m) + INTERVAL 1 DAY AS DATE) AS next_date,
       b.m AS box_scores_max,
       a.m AS advanced_stats_max
FROM b, a

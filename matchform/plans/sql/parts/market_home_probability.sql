-- Consensus fair home-win probability per game across the books quoting both sides.
WITH q AS (
    SELECT DISTINCT quote_id, game_id, book, lower(trim(side)) AS side, american_odds, quoted_at FROM betting_odds
), latest AS (
    SELECT * FROM q WHERE side IN ('home', 'away')
    QUALIFY row_number() OVER (PARTITION BY game_id, book, side ORDER BY quoted_at DESC, quote_id DESC) = 1
), d AS (
    SELECT game_id, book, side,
        1 / CASE WHEN american_odds > 0 THEN 1 + american_odds / 100.0
                 WHEN american_odds < 0 THEN 1 + 100.0 / abs(american_odds) END AS p
    FROM latest
), fair AS (
    SELECT h.game_id, h.book, h.p / (h.p + a.p) AS f
    FROM d h JOIN d a ON h.game_id = a.game_id AND h.book = a.book AND h.side = 'home' AND a.side = 'away'
    WHERE h.p IS NOT NULL AND a.p IS NOT NULL
)
SELECT game_id, count(*) AS books, avg(f) AS mean_fair_home, min(f) AS min_fair_home, max(f) AS max_fair_home
FROM fair GROUP BY game_id

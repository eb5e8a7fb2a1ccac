-- Each book's implied probabilities of a game scaled to sum to one, and its margin.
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
), pairs AS (
    SELECT h.game_id, h.book, h.p AS ph, a.p AS pa
    FROM d h JOIN d a ON h.game_id = a.game_id AND h.book = a.book AND h.side = 'home' AND a.side = 'away'
    WHERE h.p IS NOT NULL AND a.p IS NOT NULL
)
SELECT game_id, book, 'home' AS side, ph / (ph + pa) AS fair_probability, ph + pa - 1 AS margin FROM pairs
UNION ALL
SELECT game_id, book, 'away', pa / (ph + pa), ph + pa - 1 FROM pairs

-- Decimal odds and implied probability of each newest quote.
WITH q AS (
    SELECT DISTINCT quote_id, game_id, book, lower(trim(side)) AS side, american_odds, quoted_at FROM betting_odds
), latest AS (
    SELECT * FROM q WHERE side IN ('home', 'away')
    QUALIFY row_number() OVER (PARTITION BY game_id, book, side ORDER BY quoted_at DESC, quote_id DESC) = 1
), d AS (
    SELECT game_id, book, side, american_odds,
        CASE WHEN american_odds > 0 THEN 1 + american_odds / 100.0
             WHEN american_odds < 0 THEN 1 + 100.0 / abs(american_odds) END AS decimal_odds
    FROM latest
)
SELECT game_id, book, side, american_odds, decimal_odds, 1 / decimal_odds AS implied_probability FROM d

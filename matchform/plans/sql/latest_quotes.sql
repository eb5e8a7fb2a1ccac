-- Newest quote per game, book and normalised side, with the number of distinct quotes.
WITH q AS (
    SELECT DISTINCT quote_id, game_id, book, lower(trim(side)) AS side, american_odds, quoted_at FROM betting_odds
), s AS (
    SELECT * FROM q WHERE side IN ('home', 'away')
)
SELECT game_id, book, side, american_odds, quoted_at, quotes FROM (
    SELECT *, count(DISTINCT quote_id) OVER (PARTITION BY game_id, book, side) AS quotes
    FROM s
    QUALIFY row_number() OVER (PARTITION BY game_id, book, side ORDER BY quoted_at DESC, quote_id DESC) = 1
)

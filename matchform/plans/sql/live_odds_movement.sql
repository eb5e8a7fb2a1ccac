-- Opening, best and current price per game, book and side over all quotes with a price.
WITH q AS (
    SELECT DISTINCT quote_id, game_id, book, lower(trim(side)) AS side, american_odds AS a, quoted_at,
        CASE WHEN american_odds > 0 THEN 1 + american_odds / 100.0 ELSE 1 + 100.0 / abs(american_odds) END AS pays
    FROM betting_odds WHERE american_odds <> 0
)
SELECT game_id, book, side, count(*) AS quotes,
    arg_min(a, (quoted_at, quote_id)) AS opening_odds, arg_max(a, (pays, a)) AS best_odds,
    arg_max(a, (quoted_at, quote_id)) AS current_odds,
    1 / arg_max(pays, (quoted_at, quote_id)) - 1 / arg_min(pays, (quoted_at, quote_id)) AS move
FROM q WHERE side IN ('home', 'away') GROUP BY game_id, book, side

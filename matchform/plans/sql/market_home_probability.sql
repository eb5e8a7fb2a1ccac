-- uses: market_home_probability
SELECT * FROM market_home_probability

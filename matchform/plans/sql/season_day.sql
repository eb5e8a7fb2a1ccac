-- uses: season_day
SELECT * FROM season_day

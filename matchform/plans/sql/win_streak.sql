-- uses: win_streak
SELECT * FROM win_streak

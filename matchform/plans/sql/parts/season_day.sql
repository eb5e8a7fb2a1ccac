-- uses: team_game
-- Day of the season of each game, the season's first game of any team being day 1.
SELECT game_id, team_id, season, min(date) OVER (PARTITION BY season) AS season_start,
       CAST(date - min(date) OVER (PARTITION BY season) + 1 AS INTEGER) AS time_in_season
FROM team_game

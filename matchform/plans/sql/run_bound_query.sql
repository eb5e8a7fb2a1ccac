-- Postseason games of the year 2022.
SELECT id AS game_id, date, home_team_full_name AS home_team, visitor_team_full_name AS away_team,
    home_team_score, visitor_team_score
FROM past_games WHERE postseason AND year(date) = 2022

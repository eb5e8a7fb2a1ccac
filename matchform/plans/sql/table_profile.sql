-- Row and top-level column counts of the stored tables.
SELECT 'box_scores' AS table_name, (SELECT count(*) FROM box_scores) AS row_count, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'box_scores') AS column_count
UNION ALL SELECT 'advanced_stats', (SELECT count(*) FROM advanced_stats), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'advanced_stats')
UNION ALL SELECT 'games', (SELECT count(*) FROM games), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'games')
UNION ALL SELECT 'active_players', (SELECT count(*) FROM active_players), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'active_players')
UNION ALL SELECT 'player_injuries', (SELECT count(*) FROM player_injuries), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'player_injuries')
UNION ALL SELECT 'box_score_docs', (SELECT count(*) FROM box_score_docs), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'box_score_docs')
UNION ALL SELECT 'advanced_stat_pages', (SELECT count(*) FROM advanced_stat_pages), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'advanced_stat_pages')
UNION ALL SELECT 'betting_odds', (SELECT count(*) FROM betting_odds), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'betting_odds')
UNION ALL SELECT 'city_coords', (SELECT count(*) FROM city_coords), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'city_coords')
UNION ALL SELECT 'city_aliases', (SELECT count(*) FROM city_aliases), (SELECT count(*) FROM information_schema.columns WHERE table_name = 'city_aliases')

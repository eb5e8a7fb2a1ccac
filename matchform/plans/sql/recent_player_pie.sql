-- uses: recent_player_pie
SELECT * FROM recent_player_pie

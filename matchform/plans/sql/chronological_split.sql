-- uses: chronological_split
SELECT game_id, date, split FROM chronological_split

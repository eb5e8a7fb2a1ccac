-- uses: flat_box_score_docs
SELECT * FROM flat_box_score_docs

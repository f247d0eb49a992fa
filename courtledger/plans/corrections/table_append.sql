SELECT * FROM box_scores

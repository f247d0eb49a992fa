WITH merged AS ${box_score_upsert}
FROM (WITH box_scores AS (FROM merged) FROM ${advanced_stats})

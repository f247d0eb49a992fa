SELECT id, game_score, usage_rate, eff_fg_pct, off_rating FROM ${house_terms}

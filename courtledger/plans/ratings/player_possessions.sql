SELECT id, fg_part, ast_part, ft_part, orb_part, scoring_poss, fg_lost, ft_lost, total_poss
FROM ${house_terms}

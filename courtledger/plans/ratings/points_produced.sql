SELECT id, prod_fg, prod_ast, prod_orb, points_produced FROM ${house_terms}

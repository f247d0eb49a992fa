SELECT id, def_rating FROM ${house_terms}

SELECT id, off_rating FROM ${house_terms}

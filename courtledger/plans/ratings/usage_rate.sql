SELECT id, usage_rate FROM ${house_terms}

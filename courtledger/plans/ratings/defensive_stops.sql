SELECT id, stops, stops_pct FROM ${house_terms}

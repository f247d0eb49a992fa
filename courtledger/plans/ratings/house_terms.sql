-- Every term of the ratings by the house formulas.
WITH lines AS (SELECT *, true AS house FROM ${counted_lines})
FROM ${line_terms}

WITH lines AS ${counted_lines}
FROM ${side_sums}

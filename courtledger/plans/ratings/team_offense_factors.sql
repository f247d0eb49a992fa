WITH lines AS ${counted_lines}
SELECT phase, game_date, team, opponent, team_scores, orb_share, play_rate, orb_weight, kept
FROM ${side_terms}

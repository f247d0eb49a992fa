WITH lines AS ${counted_lines}
SELECT phase, game_date, team, opponent,
    t_made AS team_fg, t_att AS team_fga, t_fta AS team_fta,
    t_orb AS team_orb, t_drb AS team_drb, t_tov AS team_tov,
    o_made AS opp_fg, o_att AS opp_fga, o_fta AS opp_fta,
    o_orb AS opp_orb, o_drb AS opp_drb, o_tov AS opp_tov,
    team_possessions, opp_possessions
FROM ${side_terms}

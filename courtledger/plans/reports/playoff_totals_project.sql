SELECT * EXCLUDE (ident, scope, roster_sts, team_name_2) FROM ${playoff_totals_scan}

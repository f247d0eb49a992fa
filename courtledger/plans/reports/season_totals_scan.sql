SELECT report_id, page_no, line_no, f[1] AS scope, f[2] AS team, f[3] AS rs, f[4] AS name_team,
    f[5]::INT AS games_played, f[6]::INT AS games_started, f[7]::INT AS tot_min,
    f[8]::INT AS fg, f[9]::INT AS fga,
    try_cast(regexp_extract(f[10], '^[\d.]+$') AS DOUBLE) AS fg_pct,
    f[11]::INT AS fg3, f[12]::INT AS fg3a,
    try_cast(regexp_extract(f[13], '^[\d.]+$') AS DOUBLE) AS fg3_pct,
    f[14]::INT AS ft, f[15]::INT AS fta,
    try_cast(regexp_extract(f[16], '^[\d.]+$') AS DOUBLE) AS ft_pct,
    f[17]::INT AS off_reb, f[18]::INT AS def_reb, f[19]::INT AS tot_reb, f[20]::INT AS ast,
    f[21]::INT AS pf, f[22]::INT AS dq, f[23]::INT AS st, f[24]::INT AS tr_ovr,
    f[25]::INT AS blks, f[26]::INT AS tot_pts,
    try_cast(regexp_extract(f[27], '^[\d.]+$') AS DOUBLE) AS ppg, f[28]::INT AS high
FROM ${report_lines}
WHERE feed = 'totals' AND phase = 'regular' AND is_accepted

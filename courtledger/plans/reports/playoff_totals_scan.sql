SELECT report_id, page_no, line_no, f[1] AS ident, f[2] AS scope, f[3] AS team, f[4] AS roster_sts,
    f[5] AS name, f[6] AS team_name_2, f[7]::INT AS gms, f[8]::INT AS gms_start,
    f[9]::INT AS minutes, f[10]::INT AS fg, f[11]::INT AS fga, f[12]::INT AS fg3,
    f[13]::INT AS fg3a, f[14]::INT AS ft, f[15]::INT AS fta, f[16]::INT AS off_rbd,
    f[17]::INT AS def_rbd, f[18]::INT AS tot_rbd, f[19]::INT AS ast, f[20]::INT AS pf,
    f[21]::INT AS dq, f[22]::INT AS stl, f[23]::INT AS tov, f[24]::INT AS blk,
    f[25]::INT AS pts, f[26]::INT AS hi
FROM ${report_lines}
WHERE feed = 'totals' AND phase = 'playoffs' AND is_accepted

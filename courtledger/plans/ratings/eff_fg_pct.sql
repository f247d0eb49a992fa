SELECT id,
    printf('%.2f', coalesce((fgm + 0.5e0 * tpm) / nullif(att, 0), 0)::FLOAT::DOUBLE)::DOUBLE + 0e0
        AS eff_fg_pct
FROM ${counted_lines}

SELECT id,
    printf('%.2f', (pts + 0.4e0 * made - 0.7e0 * att - 0.4e0 * (fta - ftm) + 0.7e0 * orb
        + 0.3e0 * drb + stl + 0.7e0 * ast + 0.7e0 * blk - 0.4e0 * pf - tov
    )::FLOAT::DOUBLE)::DOUBLE + 0e0 AS game_score
FROM ${counted_lines}

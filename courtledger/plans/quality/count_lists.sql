-- Each line with its eighteen counts in one list.
SELECT *,
    [games_played, mp, fgm, fga, tpm, tpa, ftm, fta, orb, drb, trb, ast, pf, disqualifications,
        stl, tov, blk, pts] AS counts
FROM ${counted_lines}

SELECT id, assist_to_turnover FROM ${derived_lines}

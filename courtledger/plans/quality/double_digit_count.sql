SELECT id, dbl_trpl_double FROM ${derived_lines}

FROM ${totals_refresh}

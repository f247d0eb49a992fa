SELECT player_name, display_name FROM ${resolve_with_fallback}

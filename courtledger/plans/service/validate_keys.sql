SELECT call_id, called_at, ip, route, is_valid FROM ${checked_calls}

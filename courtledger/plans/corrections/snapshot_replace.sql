SELECT * FROM roster WHERE is_active

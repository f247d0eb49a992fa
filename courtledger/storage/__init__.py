"""Table storage, keyed writes, scratch space and the database sink."""

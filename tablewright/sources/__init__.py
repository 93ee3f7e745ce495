"""Ways to read tables: by name, by query text, by view, as of a time, with a caller schema."""

"""Writing, reading, validating and compacting the JSON Lines archive."""

"""Silver and quarantine: deduplicated, typed and validated entities, and their rejected rows."""

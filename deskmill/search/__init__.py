"""Full-text search over an inverted index stored as three tables and queried with joins."""

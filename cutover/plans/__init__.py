"""Named queries. Each takes a session and the folder holding the tables."""

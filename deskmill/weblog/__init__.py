"""Web server logs: request parsing, traffic statistics and client profiles."""

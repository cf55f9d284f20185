"""Message broker data: topics, queue routing and inter-service payloads."""

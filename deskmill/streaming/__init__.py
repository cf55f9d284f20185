"""Structured Streaming jobs, with the sinks and state management needed to stop and resume safely."""

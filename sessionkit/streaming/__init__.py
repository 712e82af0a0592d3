"""The JSON activity feed as Structured Streaming jobs."""

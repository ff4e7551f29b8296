"""Structured Streaming jobs: continuous Bronze landing and a continuously upserted Silver."""

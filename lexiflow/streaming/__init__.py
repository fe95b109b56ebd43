"""Structured Streaming jobs: watched folders to topics, topics to the lakehouse table and to predictions."""

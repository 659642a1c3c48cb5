"""Structured Streaming jobs over broker-shaped message streams."""

"""Structured Streaming jobs: the monitors run continuously."""

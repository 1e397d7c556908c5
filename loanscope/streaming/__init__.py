"""Structured Streaming jobs over loan snapshots and the status change feed."""

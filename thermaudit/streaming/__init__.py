"""Structured Streaming jobs over synced inspection steps."""

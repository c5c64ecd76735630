"""Structured Streaming jobs whose state survives stops and restarts."""

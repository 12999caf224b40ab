"""Structured Streaming jobs that consume the four message topics."""

"""Structured Streaming jobs that keep report figures current as rows arrive."""

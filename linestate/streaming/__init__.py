"""Structured Streaming jobs that process deliveries from a landing folder."""

"""Structured Streaming jobs. All are restartable and handle arbitrarily late events."""

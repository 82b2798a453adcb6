"""Structured Streaming forms of the roll-up jobs and of cart state."""

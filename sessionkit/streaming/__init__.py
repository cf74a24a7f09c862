"""Structured Streaming versions of the session and count jobs."""

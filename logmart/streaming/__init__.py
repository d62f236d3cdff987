"""Structured Streaming jobs over landed log files as they arrive."""

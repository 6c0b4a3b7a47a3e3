"""Structured Streaming jobs over the message bus and landed files."""

"""Structured Streaming jobs over the message change stream."""

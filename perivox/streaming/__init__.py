"""Structured Streaming jobs over the queue of box requests."""

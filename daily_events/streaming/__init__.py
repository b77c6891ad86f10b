"""Structured Streaming jobs over arriving batches and landing files."""

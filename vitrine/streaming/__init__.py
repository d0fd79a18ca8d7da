"""Structured Streaming jobs over the exports read as streams."""

"""Structured Streaming jobs over landing files of the order line feed."""

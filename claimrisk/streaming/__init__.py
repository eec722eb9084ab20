"""Structured Streaming jobs over arriving claim submissions."""

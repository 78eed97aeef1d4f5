"""Structured Streaming jobs over the arriving bronze rows."""

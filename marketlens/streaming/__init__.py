"""Structured Streaming jobs over landed feed and history files."""

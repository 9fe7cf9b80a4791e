"""Readers: stored tables, landed files, relational tables."""

"""Preparation of training data: dedup, quality, privacy, tokens, search and layout."""

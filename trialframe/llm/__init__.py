"""Preparing text, pages and vectors as training data: filtering, deduplication, scoring, mixing, sharding."""

"""Structured Streaming jobs: landed pages arrive as files and are loaded micro-batch by micro-batch."""

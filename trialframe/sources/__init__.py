"""Readers and writers at the edges: landed pages, the raw snapshot table, page files, the registry API."""

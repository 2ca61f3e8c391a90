"""DataFrame -> DataFrame jobs over landed pages and the raw snapshot table."""

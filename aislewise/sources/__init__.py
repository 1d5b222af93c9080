"""Data sources: stored tables, CSV feeds, the landing zone and message streams."""

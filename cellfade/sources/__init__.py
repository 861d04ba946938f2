"""Input table readers and output table writers."""

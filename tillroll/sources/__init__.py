"""Data sources and sinks: export files, topics and stored tables."""

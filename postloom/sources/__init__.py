"""Data sources and sinks: files, listings, stored tables and databases."""

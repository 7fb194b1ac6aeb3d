"""Sinks for writing to tables, files, databases and remote services."""

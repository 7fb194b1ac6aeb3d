"""Data sources: files, captured payloads, tables, databases and message brokers."""

"""Data sources and sinks: raw files, SQLite, the snapshot lake, the mart and relational databases."""

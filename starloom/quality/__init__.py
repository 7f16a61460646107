"""Column-level data quality rules for cleaning tables, with auditing of every check."""

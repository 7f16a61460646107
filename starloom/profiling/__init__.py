"""Data profiling for arbitrary tables: missing values, duplicates, outliers, drift, and cheap approximations of these.

The functions take a mapping of table names to DataFrames and profile them all in the same Spark jobs.
"""

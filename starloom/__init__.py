"""Starloom: Spark ETL from operational tables to a cleaned data lake, a star schema and reports."""

__version__ = "0.1.0"

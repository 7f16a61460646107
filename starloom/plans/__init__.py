"""Warehouse pipelines: ingest sources into clean snapshots, build the star schema, and load it into the mart."""

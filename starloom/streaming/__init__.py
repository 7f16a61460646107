"""Structured Streaming jobs that load incoming files into the warehouse.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``. Run it with ``deliveries.run_available_now``, or
set a trigger and checkpoint and start it yourself. All jobs resume from their checkpoint without losing or duplicating
rows.
"""

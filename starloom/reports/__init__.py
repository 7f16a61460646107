"""Business reports. Each takes a SparkSession and the directory of the raw tables.

Sales figures use the same logic as the mart: lines without a matching order are excluded, lines are deduplicated to
the latest per order and product, and null amounts count as 0. They are computed on the sources' integer IDs, which
are much cheaper to shuffle than the mart's string keys.
"""

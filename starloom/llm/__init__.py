"""Corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Spark shuffles and groups the rows, and
each task processes batches of text with vectorised NumPy code. Nothing else in the library depends on this package.
"""

from starloom.workspace import register_module_by_value

register_module_by_value(__name__)

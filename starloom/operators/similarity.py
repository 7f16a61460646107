"""An exact edit-distance join that avoids all-pairs comparison within a block.

Strings are compared only if they share a signature. Two signature schemes guarantee that no match is missed:

* Segments, from Li et al., "Pass-Join" (2011). If a string is split into k + 1 segments, any string within k edits
  contains one of them unchanged, near the same position. This yields few signatures, regardless of string length.
* Deletions, from Bocek et al., "Fast Similarity Search in Large Dictionaries" (2007). Strings within k edits become
  equal after at most k deletions from each. This yields many signatures, but they are highly selective. They are used
  for short strings in large blocks, where a segment such as a common first name would match much of the block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.conform import prepend_literal_columns
from starloom.operators.joins import lookup_join
from starloom.workspace import materialize

LARGE_BLOCK_THRESHOLD = 1000

_SHORT_TEXT_LENGTH = 40


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all row pairs with equal ``block_keys`` whose ``text_col`` values are within ``max_edits`` edits.

    Both DataFrames must have the blocking keys and text column, and share no other column names. Rows with a null key
    or text never match. Strings of any length are compared in full, and are returned as ``left_<text_col>`` and
    ``right_<text_col>`` with their ``distance`` in code points.
    """
    left_col = f"left_{text_col}"
    right_col = f"right_{text_col}"
    left, right = left.dropna(subset=[*block_keys, text_col]), right.dropna(
        subset=[*block_keys, text_col]
    )
    left_texts, right_texts = (
        side.select(*block_keys, F.col(text_col).alias("_text")).distinct()
        for side in (left, right)
    )
    block_sizes = right_texts.groupBy(*block_keys).count()
    large_blocks = materialize(
        prepend_literal_columns(
            block_sizes.filter(F.col("count") >= large_block_threshold).select(
                *block_keys
            ),
            _crowded=True,
        )
    )

    probes = _build_probe_signatures(
        lookup_join(left_texts, large_blocks, block_keys), max_edits
    ).withColumnRenamed("_text", left_col)
    index = _index(
        lookup_join(right_texts, large_blocks, block_keys), max_edits
    ).withColumnRenamed("_text", right_col)
    matches = materialize(
        lookup_join(probes, materialize(index), [*block_keys, "_signature"], "inner")
        .select(
            *block_keys,
            left_col,
            right_col,
            F.levenshtein(left_col, right_col, max_edits).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
    left_matches = lookup_join(
        left.withColumnRenamed(text_col, left_col),
        matches,
        [*block_keys, left_col],
        "inner",
    )
    return lookup_join(
        left_matches,
        right.withColumnRenamed(text_col, right_col),
        [*block_keys, right_col],
        "inner",
    )


def _index(texts: DataFrame, max_edits: int) -> DataFrame:
    """Index short strings in large blocks by deletion signatures, and all others by segment signatures."""
    use_deletions = F.isnotnull("_crowded") & (F.length("_text") <= _SHORT_TEXT_LENGTH)
    segment_specs = [(0, segment_index, 0) for segment_index in range(max_edits + 1)]
    segment_signatures = _build_segment_signatures(
        texts.filter(~use_deletions), segment_specs, max_edits
    )
    return segment_signatures.unionByName(
        _build_deletion_signatures(texts.filter(use_deletions), max_edits)
    )


def _build_probe_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """For each string, generate every signature under which a matching string could be indexed."""
    # At least one unchanged segment has no more edits than segments before it, and likewise after it.
    segment_specs = [
        (length_diff, segment_index, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    deletion_candidates = texts.filter(
        F.isnotnull("_crowded") & (F.length("_text") <= _SHORT_TEXT_LENGTH + max_edits)
    )
    return _build_segment_signatures(texts, segment_specs, max_edits).unionByName(
        _build_deletion_signatures(deletion_candidates, max_edits)
    )


def _build_segment_signatures(
    texts: DataFrame, segment_specs: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Hash one segment per spec, given as (probe length minus indexed length, segment index, position shift)."""
    specs_sql = ", ".join(
        f"named_struct('shorter_by', {a}, 'number', {b}, 'shift', {c})"
        for a, b, c in segment_specs
    )
    indexed_length = F.length("_text") - F.col("_at.shorter_by")
    segment_index = F.col("_at.number")

    def get_offset(index: Column) -> Column:
        return F.floor(indexed_length * index / (max_edits + 1)).cast("int")

    start = get_offset(segment_index) + F.col("_at.shift")
    size = get_offset(segment_index + 1) - get_offset(segment_index)
    return (
        texts.withColumn("_at", F.explode(F.expr(f"array({specs_sql})")))
        .filter(
            (indexed_length >= 0) & (start >= 0) & (start + size <= F.length("_text"))
        )
        .select(
            *texts.columns,
            F.xxhash64(
                indexed_length, segment_index, F.substring("_text", start + 1, size)
            ).alias("_signature"),
        )
    )


def _build_deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash each deletion variant, deleting left to right so that each combination of positions is generated once.

    Deleting past the end of the string is a no-op.
    """
    variants = texts.withColumns({"_rest": F.col("_text"), "_at": F.lit(1)})
    for _ in range(max_edits):
        with_positions = variants.withColumn(
            "_at", F.explode(F.sequence("_at", F.length("_rest") + 1))
        )
        variants = with_positions.withColumn(
            "_rest", F.overlay("_rest", F.lit(""), "_at", 1)
        )
    return variants.select(*texts.columns, F.xxhash64("_rest").alias("_signature"))

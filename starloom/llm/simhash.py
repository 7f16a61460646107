"""Near-duplicate detection using SimHash fingerprints, matched on Golay-code fuzzy keys.

Fingerprints are deduplicated first, so exact duplicates add no matching cost. The distinct ones are self-joined on their
fuzzy keys, and each candidate pair is verified by Hamming distance. No pair within the distance is missed.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.frames import (
    ROW_KEY,
    rank_to_doc_id,
    select_with_row_key,
    checkpoint,
    checkpoint_text_scan,
    text_udf,
)
from starloom.llm.golay import error_patterns, fuzzy_keys
from starloom.llm.words import Words, list_array, lengths_to_offsets, concat_ranges
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import first_rows_per_group

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 32

_SHINGLE_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half of the XXH64 hashes
    of the space-joined shingles, counting duplicates. Text with fewer than ``shingle_words`` words forms a single
    shingle. Null and blank texts hash to zero.
    """
    return text_udf(partial(_fingerprints, shingle_words=shingle_words), "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if they differ in at most ``max_distance`` bits (0 to 4). Null and blank texts are matched like
    any other. Duplicate rows are preserved and other columns are ignored. ``component_id`` is null only if every id in
    the group is null. ``hot_bucket_threshold`` affects the query plan but not the result.
    """
    fingerprints = checkpoint_text_scan(
        select_with_row_key(
            docs, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    labelled = _label_fingerprints(fingerprints, max_distance, hot_bucket_threshold)
    min_ids = labelled.groupBy("root").agg(
        rank_to_doc_id(F.min("first.rank")).alias("component_id")
    )
    component_ids = checkpoint(
        lookup_join(labelled, min_ids, "root").select("fingerprint", "component_id")
    )
    grouped = lookup_join(fingerprints, component_ids, "fingerprint")
    return grouped.select(
        rank_to_doc_id("rank").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Keep exactly one unmodified row from each of the ``near_duplicate_groups``: the one with the smallest id.

    Null ids sort last, and ties are broken by row content.
    """
    fingerprints = checkpoint_text_scan(
        select_with_row_key(
            docs, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    labelled = _label_fingerprints(fingerprints, max_distance, hot_bucket_threshold)
    canonical_keys = checkpoint(
        labelled.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    rows = select_with_row_key(docs, F.struct("*").alias("row"))
    unique_rows = first_rows_per_group(
        rows, ROW_KEY, [F.to_json(F.col("row").dropFields("text"))], 1, "copy"
    )
    return unique_rows.join(canonical_keys, list(ROW_KEY), "left_semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect all distinct ``fingerprint`` values within ``max_distance``.

    Only buckets of at most ``hot_bucket_threshold`` fingerprints are self-joined. Larger buckets are handled by
    ``_midpoint_edges``, which is also exact and runs in time linear in the bucket size.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(f"max_distance must be between 0 and 4, not {max_distance}")

    @F.arrow_udf("array<long>")
    def golay_keys(values: pa.Array) -> pa.Array:
        keys = fuzzy_keys(values.to_numpy(), max_distance)
        return list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

    entries = fingerprints.select(
        "fingerprint",
        F.explode(F.array_distinct(golay_keys("fingerprint"))).alias("key"),
    )
    shared_keys = checkpoint(
        entries.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = checkpoint(lookup_join(entries, shared_keys, "key", "inner"))
    small_buckets = members.filter(F.col("size") <= hot_bucket_threshold)
    hot_buckets = members.filter(F.col("size") > hot_bucket_threshold)
    left, right = (
        small_buckets.select("key", F.col("fingerprint").alias(side))
        for side in ("high", "low")
    )
    candidates = (
        left.join(right, "key")
        .select("high", "low")
        .union(_midpoint_edges(hot_buckets, max_distance))
    )
    return candidates.filter(F.col("high") > F.col("low")).filter(
        F.expr("bit_count(high ^ low)") <= max_distance
    )


def _midpoint_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Connect each fingerprint to the fingerprint nearest each point within ``ceil(max_distance / 2)`` bits of it.

    Any two matching fingerprints have a midpoint in Hamming space, and the fingerprint nearest to that midpoint is
    within ``max_distance`` of both.
    """
    flip_masks = F.lit(error_patterns(64, math.ceil(max_distance / 2)))
    points = (
        members.select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(flip_masks).alias("flip"))
    )
    points = points.selectExpr(
        "fingerprint", "fingerprint ^ flip AS point", "bit_count(flip) AS steps"
    )
    # Each point has at most one fingerprint per flip mask, so the window partitions are bounded.
    hubs = points.withColumn(
        "hub",
        F.expr(
            "first(fingerprint) OVER (PARTITION BY point ORDER BY steps, fingerprint)"
        ),
    )
    return hubs.select(
        F.greatest("fingerprint", "hub").alias("high"),
        F.least("fingerprint", "hub").alias("low"),
    )


def _label_fingerprints(
    fingerprints: DataFrame, max_distance: int, hot_bucket_threshold: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest row key (``first``) and the ``root`` of its component."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*ROW_KEY)).alias("first")
        )
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance, hot_bucket_threshold)
    )
    labelled = distinct.join(components, F.col("fingerprint") == F.col("high"), "left")
    return checkpoint(
        labelled.select(
            "fingerprint", "first", F.coalesce("low", "fingerprint").alias("root")
        )
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, lower=True)
    joined, word_offsets = words.spaced()
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    spans = zip(
        word_offsets[starts].tolist(),
        (word_offsets[starts + np.repeat(lengths, n_shingles)] - 1).tolist(),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[start:end], _SHINGLE_SEED) for start, end in spans], np.uint64
    )

    non_empty = np.flatnonzero(n_shingles)
    offsets = lengths_to_offsets(n_shingles)[non_empty]
    result = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, offsets)
        result[non_empty[2 * votes > n_shingles[non_empty]]] |= np.uint64(1 << bit)
    return pa.array(result.view(np.int64))

"""MinHash LSH: band keys for shingle sets, candidate generation, and clustering verified by exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from starloom.llm.frames import checkpoint
from starloom.llm.words import lengths_to_offsets, parent_indices, mix64
from starloom.operators.conform import union_by_name

TILE_SIDE = 1024

_SLIDING_ROWS = 2
_SHINGLE_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-6


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the (bands, rows) that reach ``recall`` at the given ``similarity`` with the fewest false positives."""
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - similarity**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


def band_keys(
    shingles: np.ndarray, sizes: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return a row of ``bands`` LSH keys per set. ``shingles`` concatenates non-empty hash sets of the given ``sizes``."""
    hashes32 = (shingles >> 32).astype(np.uint32)
    set_starts = lengths_to_offsets(sizes)[:-1]
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    keys = np.repeat(
        mix64(np.arange(1, bands + 1, dtype=np.uint64))[:, None], len(sizes), axis=1
    )
    for i, multiplier in enumerate(multipliers):
        keys[i // rows] = mix64(
            keys[i // rows] ^ np.minimum.reduceat(hashes32 * multiplier, set_starts)
        )
    return keys.T.view(np.int64)


def sliding_band_keys(shingles: np.ndarray, window_size: int) -> np.ndarray:
    """Return one band key per sliding window of ``window_size`` shingle hashes. Adjacent windows usually share a key."""
    keys = np.zeros(max(len(shingles) - window_size + 1, 0), np.uint64)
    for _ in range(_SLIDING_ROWS):
        minima = shingles = mix64(shingles)
        for level in range(math.ceil(math.log2(window_size))):
            step = min(1 << level, window_size - (1 << level))
            minima = np.minimum(minima[:-step], minima[step:])
        keys = mix64(keys ^ minima)
    return keys.view(np.int64)


def cluster_sets(
    members: DataFrame, sets: DataFrame, similarity: float, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Cluster sets that share a bucket and meet ``similarity``. Components are returned as ``high`` to ``low`` edges.

    ``members`` holds the distinct (``band``, ``digest``) rows of each bucket, plus its ``pivot``, one of its digests.
    ``sets`` holds one row per ``digest`` with its distinct ``shingles``. No match is missed, and large buckets are never
    self-joined:

    1. Compare each member with its pivot only, which resolves a group of near duplicates in linear time.
    2. Split buckets of over ``tile_side`` members that still span several components (e.g. variants of a template) with
       ``rare_shingle_buckets``, then repeat the pivot comparison on the new buckets.
    3. Compare the remaining unresolved members in tiles of bounded size.
    """
    components = connected_components(_pivot_edges(members, sets, similarity))
    unresolved = _unresolved_members(members, components)
    is_hot = F.col("size") > tile_side
    if not unresolved.filter(is_hot).isEmpty():
        hot_sets = checkpoint(
            sets.join(unresolved.filter(is_hot), "digest", "left_semi")
        )
        rebucketed = rare_shingle_buckets(hot_sets, similarity)
        components = connected_components(
            components.union(_pivot_edges(rebucketed, hot_sets, similarity))
        )
        unresolved = _unresolved_members(
            union_by_name([unresolved.filter(~is_hot), rebucketed]), components
        )

    assignments = checkpoint(_assign_tiles(unresolved, tile_side))
    tile_members = F.collect_list(
        F.struct("component", "is_probe", "is_target", "shingles")
    ).alias("seats")
    tiles = (
        assignments.join(sets, "digest")
        .groupBy("band", "tile")
        .agg(tile_members)
        .select("seats")
    )
    return connected_components(
        components.union(
            tiles.mapInArrow(partial(_link_tiles, similarity=similarity), EDGE_SCHEMA)
        )
    )


def rare_shingle_buckets(sets: DataFrame, similarity: float) -> DataFrame:
    """Assign ``sets`` to buckets (``band``, ``digest``, ``pivot``) so that every pair meeting ``similarity`` shares one.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008). With shingles sorted rarest first, two sets
    collide on their first common shingle. They can only overlap from that position on, which bounds the size of a
    matching set. A set is therefore pruned from the buckets of its frequent shingles, where all candidates are too large.
    """
    entries = sets.select(
        "digest",
        F.size("shingles").alias("length"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = checkpoint(entries.groupBy("shingle").count())
    suffix_length = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("count"), "shingle")
    )
    prefixes = checkpoint(
        entries.join(frequencies, "shingle")
        .withColumn(
            "largest_partner",
            suffix_length * (1 + 1 / similarity)
            - F.col("length")
            + _ROUNDING_TOLERANCE,
        )
        .filter(
            (F.col("count") > 1)
            & (F.col("largest_partner") >= F.col("length") * similarity)
        )
    )
    buckets = prefixes.groupBy("shingle").agg(
        F.min("length").alias("shortest"),
        F.max("largest_partner").alias("longest_wanted"),
        F.max_by(
            "digest", F.struct(F.col("largest_partner") - F.col("length"), "digest")
        ).alias("pivot"),
    )
    candidates = prefixes.join(checkpoint(buckets), "shingle").filter(
        "largest_partner >= shortest AND length <= longest_wanted"
    )
    return checkpoint(
        candidates.select(F.col("shingle").alias("band"), "digest", "pivot")
    )


def _pivot_edges(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    pairs = members.select(
        F.greatest("digest", "pivot").alias("high"),
        F.least("digest", "pivot").alias("low"),
    )
    candidates = pairs.filter("high > low").distinct()
    for side in ("high", "low"):
        candidates = candidates.join(
            sets.select(
                F.col("digest").alias(side), F.col("shingles").alias(f"{side}_set")
            ),
            side,
        )
    jaccard = F.size(F.array_intersect("high_set", "low_set")) / F.size(
        F.array_union("high_set", "low_set")
    )
    return candidates.filter(jaccard >= similarity).select("high", "low")


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain further edges.

    Each row includes its ``component`` and its bucket's ``size`` and ``largest`` component. Two-member buckets are
    skipped because the pivot comparison already covered their only pair.
    """
    labelled = members.join(
        components.withColumnRenamed("high", "digest"), "digest", "left"
    )
    labelled = checkpoint(
        labelled.select(
            "band", "digest", F.coalesce("low", "digest").alias("component")
        )
    )
    buckets = (
        labelled.groupBy("band", "component")
        .count()
        .groupBy("band")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .filter("size > 2 AND size > largest.count")
    )
    return checkpoint(labelled.join(checkpoint(buckets), "band"))


def _assign_tiles(unresolved: DataFrame, tile_side: int) -> DataFrame:
    """Assign the members of unresolved buckets to tiles of about ``tile_side`` probes by ``tile_side`` targets.

    Every member is a target, but only those outside the bucket's largest component are probes. This keeps the cost
    linear in the size of that component and bounds task memory by the tile size.
    """
    grid = unresolved.selectExpr(
        "band",
        "digest",
        "component",
        f"ceil((size - largest.count) / {tile_side}) AS height",
        f"ceil(size / {tile_side}) AS width",
        "if(component != largest.component, pmod(digest, height), NULL) AS y",
        "pmod(digest, width) AS x",
    )
    target_tiles = F.expr("sequence(x, x + (height - 1) * width, width)")
    probe_tiles = F.expr(
        "coalesce(sequence(y * width, y * width + width - 1), array())"
    )
    return grid.withColumn(
        "tile", F.explode(F.array_union(target_tiles, probe_tiles))
    ).selectExpr(
        "band",
        "tile",
        "digest",
        "component",
        "(tile DIV width) <=> y AS is_probe",
        "tile % width = x AS is_target",
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if edges := [_link_tile(tile.values, similarity) for tile in batch["seats"]]:
            yield from pa.Table.from_batches(edges).combine_chunks().to_batches()


def _link_tile(members: pa.StructArray, similarity: float) -> pa.RecordBatch:
    """Compare a tile's probes and targets by exact Jaccard and return contracted edges between matching components."""
    component, is_probe, is_target, sets = members.flatten()
    probes, targets = (
        np.flatnonzero(flags.to_numpy(zero_copy_only=False))
        for flags in (is_probe, is_target)
    )
    sizes = sets.value_lengths().to_numpy()
    _, shingle_ids, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = parent_indices(sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]

    overlaps = np.zeros((len(probes), len(targets)))
    n_shared = np.count_nonzero(frequencies > 1)
    for start in range(0, n_shared, _SHINGLE_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros(
            (len(sizes), min(_SHINGLE_BATCH_SIZE, n_shared - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence[probes] @ incidence[targets].T
    probe_idx, target_idx = np.nonzero(
        overlaps / (sizes[probes, None] + sizes[targets] - overlaps) >= similarity
    )
    return contract_edges(
        component.to_numpy()[probes[probe_idx]],
        component.to_numpy()[targets[target_idx]],
    )

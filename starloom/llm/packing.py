"""Best-fit packing of documents into training sequences, separating duplicates and documents from the same source.

Documents are hash-partitioned into groups of bounded size, which spreads a skewed source or cluster evenly, and each
group is packed independently. Only lengths and labels are shuffled, never the text.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import as_column
from starloom.llm.frames import small_batches, checkpoint_with_count
from starloom.llm.tokens import broadcast_tokenizer, token_count
from starloom.llm.words import parent_indices, concat_ranges

CAPACITY = 2048
GROUP_SIZE = 4096

_PLACEMENTS = """doc_id long, source string, cluster string, piece long, token_start long, n_tokens long,
    pack_id long, pack_offset long"""


def pack_texts(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_per_source: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Run ``pack_best_fit`` on each text's token count plus one end-of-document token.

    Identical texts form a cluster. Null text is treated as empty.
    """
    length = (
        token_count(
            F.coalesce("text", F.lit("")),
            broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        )
        + 1
    )
    return pack_best_fit(
        docs, length, text_cluster(), capacity=capacity, max_per_source=max_per_source
    )


def text_cluster() -> Column:
    """Hash ``text`` into a cluster label shared by exact duplicates. Null text is treated as empty."""
    return F.hex(F.xxhash64(F.coalesce("text", F.lit(""))))


def pack_best_fit(
    docs: DataFrame,
    length: Column | str,
    cluster: Column | str,
    source: Column | str = "source",
    capacity: int = CAPACITY,
    max_per_source: int = 1,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Assign all document tokens to packs of at most ``capacity`` tokens using best-fit decreasing.

    Only documents longer than ``capacity`` are split, into full-size pieces and a remainder. Pieces are assigned longest
    first to the fullest pack that has space, no piece from the same duplicate ``cluster`` and fewer than
    ``max_per_source`` pieces from the same ``source``. Sources and clusters that must span most packs are placed first.
    Ties are broken by smallest id and oldest pack, so the result is independent of input partitioning.

    Returns one row per piece: ``doc_id``, ``source`` and ``cluster`` (as strings), ``piece`` (zero-based),
    ``token_start`` (offset in the document), ``n_tokens``, ``pack_id`` and ``pack_offset``. A null source or cluster
    never conflicts. A null, zero or negative length yields one empty piece. Duplicate rows and null ids are packed
    like any other row.
    """
    if min(capacity, max_per_source, group_size) < 1:
        raise ValueError("capacity, max_per_source and group_size must be positive")
    doc_lengths = docs.select(
        F.col("doc_id").cast("long"),
        as_column(source).cast("string").alias("source"),
        as_column(cluster).cast("string").alias("cluster"),
        F.greatest(as_column(length).cast("long"), F.lit(0)).alias("length"),
    )
    with small_batches(docs.sparkSession):
        items, n_items = checkpoint_with_count(doc_lengths)
    n_groups = max(math.ceil(n_items / group_size), 1)
    # Duplicate rows have the same hash, so count them and salt them across consecutive groups to avoid skew.
    salted = items.groupBy(*items.columns).count()
    salted = salted.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.least("count", F.lit(n_groups)) - 1))
    )
    partitioned = salted.select(
        *items.columns,
        (
            (F.pmod(F.xxhash64(*items.columns), n_groups) + F.col("share")) % n_groups
        ).alias("group"),
        F.ceil((F.col("count") - F.col("share")) / n_groups).alias("copies"),
    )
    return partitioned.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity, max_per_source), _PLACEMENTS
    )


class OpenPacks:
    """Open packs sorted by remaining capacity, each with bitmasks of the sources and clusters it can no longer accept."""

    def __init__(self, capacity: int, max_per_source: int) -> None:
        self._capacity = capacity
        self._max_per_source = max_per_source
        self._by_room: list[tuple[int, int]] = []
        self._sources: list[int] = []
        self._clusters: list[int] = []
        self._held: Counter[tuple[int, int]] = Counter()

    def place(self, size: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """Add a piece to the best-fitting compatible pack, opening one if needed, and return (pack index, offset)."""
        for position in range(
            bisect.bisect_left(self._by_room, (size, 0)), len(self._by_room)
        ):
            remaining, pack = self._by_room[position]
            if not (
                self._sources[pack] & source_bit or self._clusters[pack] & cluster_bit
            ):
                del self._by_room[position]
                break
        else:
            remaining = self._capacity
            pack = len(self._sources)
            self._sources.append(0)
            self._clusters.append(0)
        self._clusters[pack] |= cluster_bit
        self._held[pack, source_bit] += 1
        if self._held[pack, source_bit] == self._max_per_source:
            self._sources[pack] |= source_bit
        bisect.insort(self._by_room, (remaining - size, pack))
        return pack, self._capacity - remaining


def _pack_group(group: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    items = group.sort_by(
        [(name, "ascending") for name in ("doc_id", "source", "cluster", "length")]
    )
    items = items.take(parent_indices(items["copies"].to_numpy()))
    n_pieces = np.maximum(-(-items["length"].to_numpy() // capacity), 1)
    pieces = items.take(parent_indices(n_pieces))
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    sizes = np.minimum(pieces["length"].to_numpy() - piece_indices * capacity, capacity)

    packs = OpenPacks(capacity, max_per_source)
    placements = np.zeros((len(sizes), 2), np.int64)
    source_bits = _label_bitmasks(pieces["source"])
    cluster_bits = _label_bitmasks(pieces["cluster"])
    is_dominant = _is_dominant_label(
        source_bits, sizes, capacity, max_per_source
    ) | _is_dominant_label(cluster_bits, sizes, capacity, 1)
    for piece in np.lexsort((-sizes, ~is_dominant)).tolist():
        placements[piece] = packs.place(
            int(sizes[piece]), source_bits[piece], cluster_bits[piece]
        )
    return pa.table(
        {
            **{name: pieces[name] for name in ("doc_id", "source", "cluster")},
            "piece": piece_indices,
            "token_start": piece_indices * capacity,
            "n_tokens": sizes,
            "pack_id": group["group"][0].as_py() << 32 | placements[:, 0],
            "pack_offset": placements[:, 1],
        }
    )


def _is_dominant_label(
    labels: list[int], sizes: np.ndarray, capacity: int, max_per_pack: int
) -> np.ndarray:
    """Flag pieces whose label needs multiple packs and over half of the packs that pieces below ``capacity`` would fill.

    If placed last, the short pieces of such a label would not fit the existing packs and each open a nearly empty one.
    """
    is_partial = sizes < capacity
    counts = Counter(filter(None, itertools.compress(labels, is_partial)))
    threshold = max_per_pack * max(sizes[is_partial].sum() / capacity / 2, 1)
    return np.array([counts[label] for label in labels]) > threshold


def _label_bitmasks(labels: pa.ChunkedArray) -> list[int]:
    """Encode a group's labels as one-hot bitmasks, using 0 for null."""
    codes = labels.combine_chunks().dictionary_encode().indices
    return [0 if code is None else 1 << code for code in codes.to_pylist()]

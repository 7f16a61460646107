"""Detect benchmark contamination in a corpus with greedy string tiling, which tolerates reordered sentences.

Documents and benchmark items are joined on seeds, n-grams of ``min_match`` words. Pairs that share enough seeds are
tiled with running Karp-Rabin matching (Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin
Matching", 1993).

The benchmark is broadcast, so the corpus is never shuffled to find matches. A benchmark larger than ``block_bytes``
is split into blocks of about that size, each requiring a separate scan of the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import (
    ROW_KEY,
    rank_to_doc_id,
    select_with_row_key,
    checkpoint,
    checkpoint_text_scan,
    text_udf,
    join_on_row_key,
)
from starloom.llm.words import ALPHANUMERIC, Words, concat_ranges, rolling_hashes

MIN_MATCH = 5
MIN_COVERAGE = 0.5
BLOCK_BYTES = 16 << 20

_FIRST_SEARCH_LENGTH = 20
_PREFILTER_BITS = 24
_TILES = "array<struct<item_word: long, doc_word: long, length: long>>"
_MATCHES = f"array<struct<item_id: long, coverage: double, tiles: {_TILES}>>"
_TILE = pa.struct(
    {"item_word": pa.int64(), "doc_word": pa.int64(), "length": pa.int64()}
)
_MATCH = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE)}
)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (``doc_id``, ``item_id``, ``coverage``, ``tiles``) where tiles cover at least ``min_coverage`` of an item.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. Words are alphanumeric sequences with A-Z
    lowercased, so punctuation and spacing do not affect matching. A tile is a shared sequence of at least ``min_match``
    words, and tiles never overlap. Null texts and texts shorter than ``min_match`` words never match. Benchmark items
    are deduplicated, while duplicate documents and null ids are preserved.
    """
    matches = _keyed_matches(docs, benchmark, min_match, min_coverage, block_bytes)
    return matches.select(
        rank_to_doc_id("rank").alias("doc_id"), "item_id", "coverage", "tiles"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a summary of ``benchmark_matches`` to every row of ``docs``, replacing columns with the same names.

    Adds ``contaminated``, plus the ``item_id``, ``coverage`` and ``tiles`` of the item with the highest coverage. Ties
    are broken by smallest id. Uncontaminated documents get a coverage of 0 and null ``item_id`` and ``tiles``.
    """
    matches = _keyed_matches(docs, benchmark, min_match, min_coverage, block_bytes)
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    ).alias("best")
    fields = F.struct(
        F.isnotnull("best").alias("contaminated"),
        F.col("best.item_id").alias("item_id"),
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.col("best.tiles").alias("tiles"),
    )
    return join_on_row_key(
        docs, checkpoint(matches.groupBy(*ROW_KEY).agg(best_match)), fields
    )


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles (item position, document position, length) of two word hash arrays, longest first, then leftmost."""
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        length, matches = _longest_matches(
            item, doc, item_unmarked, doc_unmarked, search_length
        )
        for item_pos, doc_positions in matches:
            if item_unmarked[item_pos : item_pos + length].all():
                doc_pos = next(
                    (
                        pos
                        for pos in doc_positions
                        if doc_unmarked[pos : pos + length].all()
                    ),
                    None,
                )
                if doc_pos is not None:
                    item_unmarked[item_pos : item_pos + length] = doc_unmarked[
                        doc_pos : doc_pos + length
                    ] = False
                    tiles.append((item_pos, doc_pos, length))
        if not matches and search_length == min_match:
            return tiles
        if not matches:
            search_length = max(search_length // 2, min_match)


def _longest_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    min_length: int,
) -> tuple[int, list[tuple[int, list[int]]]]:
    """Return the length and the item and document positions of the longest unmarked matches of at least ``min_length``.

    Uses binary search on the length instead of extending each seed, which would take quadratic time on texts that
    repeat a single phrase.
    """
    find_matches = partial(_common_runs, item, doc, item_unmarked, doc_unmarked)
    length = min_length
    matches = find_matches(min_length)
    upper_bound = int(item_unmarked.sum()) + 1
    while matches and upper_bound - length > 1:
        mid = (length + upper_bound) // 2
        if longer_matches := find_matches(mid):
            length, matches = mid, longer_matches
        else:
            upper_bound = mid
    return length, matches


def _common_runs(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    length: int,
) -> list[tuple[int, list[int]]]:
    """Run one Karp-Rabin scan, pairing the start of each unmarked item n-gram with its unmarked document positions."""
    doc_positions = defaultdict(list)
    for pos, digest in _unmarked_ngrams(doc, doc_unmarked, length):
        doc_positions[digest].append(pos)
    hits = (
        (start, doc_positions[digest])
        for start, digest in _unmarked_ngrams(item, item_unmarked, length)
        if digest in doc_positions
    )
    return [
        (start, positions)
        for start, positions in hits
        if np.array_equal(item[start:][:length], doc[positions[0] :][:length])
    ]


def _unmarked_ngrams(
    word_hashes: np.ndarray, is_unmarked: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    unmarked_cumsum = np.append(0, is_unmarked.cumsum())
    starts = np.flatnonzero(
        unmarked_cumsum[length:] - unmarked_cumsum[:-length] == length
    )
    return zip(starts.tolist(), rolling_hashes(word_hashes, length)[starts].tolist())


def _keyed_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    block_bytes: int,
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive and min_coverage must lie in (0, 1]"
        )
    items = checkpoint(
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) / block_bytes
        ),
        1,
    )
    block_matches = []
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_seed_index(block, min_match)
        )
        match_udf = text_udf(
            partial(
                _match_texts,
                index=index,
                min_match=min_match,
                min_coverage=min_coverage,
            ),
            _MATCHES,
        )
        block_matches.append(
            checkpoint_text_scan(
                select_with_row_key(docs, match_udf("text").alias("matches")).select(
                    *ROW_KEY, F.inline("matches")
                )
            )
        )
        index.destroy()
    return reduce(DataFrame.union, block_matches)


def _build_seed_index(items: pa.Table, min_match: int) -> dict:
    """Build an index of word hashes, sorted seeds with their positions, and a bitmap that filters out most misses."""
    words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    starts = words.windows(min_match)
    seeds = rolling_hashes(hashes, min_match)[starts]
    order = np.argsort(seeds)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[seeds >> (64 - _PREFILTER_BITS)] = True
    return {
        "item_ids": items["item_id"].to_pylist(),
        "words": hashes,
        "offsets": words.offsets,
        "seeds": seeds[order],
        "starts": starts[order],
        "sieve": np.packbits(prefilter, bitorder="little"),
    }


def _match_texts(
    texts: pa.Array, index: Broadcast, min_match: int, min_coverage: float
) -> pa.Array:
    seed_index = index.value
    words = Words(texts, ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    positions = words.windows(min_match)
    seeds = rolling_hashes(hashes, min_match)
    slots = (seeds[positions] >> (64 - _PREFILTER_BITS)).view(np.int64)
    positions = positions[seed_index["sieve"][slots >> 3] >> (slots & 7) & 1 == 1]
    positions = positions[
        seed_index["seeds"].take(
            np.searchsorted(seed_index["seeds"], seeds[positions]), mode="clip"
        )
        == seeds[positions]
    ]

    matches = [[] for _ in range(len(texts))]
    doc_indices, group_starts = np.unique(words.owners[positions], return_index=True)
    for doc_idx, doc_positions in zip(
        doc_indices, np.split(positions, group_starts[1:])
    ):
        for item_idx in _candidate_items(
            seed_index, seeds[doc_positions], min_match, min_coverage
        ):
            item = seed_index["words"][
                seed_index["offsets"][item_idx] : seed_index["offsets"][item_idx + 1]
            ]
            shared_starts = doc_positions[
                np.isin(seeds[doc_positions], rolling_hashes(item, min_match))
            ]
            # Tiles consist of seeds, so tile only the shared seeds, each with one trailing word as a separator.
            excerpt_positions = np.unique(
                shared_starts[:, None] + np.arange(min_match + 1)
            )[:-1]
            excerpt_hashes = np.where(
                np.isin(
                    excerpt_positions, shared_starts[:, None] + np.arange(min_match)
                ),
                hashes[excerpt_positions],
                0,
            )
            tiles = greedy_tiles(item, excerpt_hashes, min_match)
            coverage = sum(length for _, _, length in tiles) / len(item)
            if coverage >= min_coverage:
                doc_tiles = [
                    (item_pos, excerpt_positions[pos] - words.offsets[doc_idx], length)
                    for item_pos, pos, length in tiles
                ]
                matches[doc_idx].append(
                    (seed_index["item_ids"][item_idx], coverage, doc_tiles)
                )
    return pa.array(matches, pa.list_(_MATCH))


def _candidate_items(
    seed_index: dict, seeds: np.ndarray, min_match: int, min_coverage: float
) -> np.ndarray:
    """Return the indices of items whose seed coverage, an upper bound on tile coverage, reaches ``min_coverage``."""
    starts, ends = (
        np.searchsorted(seed_index["seeds"], np.unique(seeds), side)
        for side in ("left", "right")
    )
    covered = np.unique(
        seed_index["starts"][concat_ranges(starts, ends - starts)][:, None]
        + np.arange(min_match)
    )
    item_indices, counts = np.unique(
        np.searchsorted(seed_index["offsets"], covered, "right") - 1, return_counts=True
    )
    return item_indices[
        counts
        / (
            seed_index["offsets"][item_indices + 1]
            - seed_index["offsets"][item_indices]
        )
        >= min_coverage
    ]

"""Test best-fit packing against a brute-force reference and validate the per-pack constraints."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from starloom.llm.packing import CAPACITY, pack_best_fit, pack_texts
from starloom.llm.queries import packed_documents, stored_token_digests
from tests.comparing import assert_rows
from tests.llm.texts import DOCS_SCHEMA, generate_edge_case_docs

ITEMS_SCHEMA = "doc_id long, length long, source string, cluster long"


def generate_random_items(count: int) -> list[tuple]:
    rng = random.Random(5)
    sources = ["hot"] * 4 + [None, *"abcdefg"]
    return [
        (n, rng.randint(1, 130), rng.choice(sources), rng.choice([0, None, n, n // 3]))
        for n in range(count)
    ]


def compute_reference_placements(
    items: list[tuple], capacity: int, max_per_source: int
) -> list[tuple]:
    pieces = [
        (min(length - start, capacity), doc_id, start, source, cluster)
        for doc_id, length, source, cluster in items
        for start in range(0, length, capacity)
    ]
    remainders = [piece for piece in pieces if piece[0] < capacity]
    hot_key_threshold = max(
        sum(remainder[0] for remainder in remainders) / capacity / 2, 1
    )

    def sort_key(piece: tuple) -> tuple:
        source_count, cluster_count = (
            sum(other[n] == piece[n] for other in remainders if other[n] is not None)
            for n in (3, 4)
        )
        return (
            max(source_count / max_per_source, cluster_count) <= hot_key_threshold,
            -piece[0],
            *piece[1:3],
        )

    pack_sizes, sources, clusters, placements = (
        [],
        defaultdict(list),
        defaultdict(list),
        [],
    )
    for size, doc_id, start, source, cluster in sorted(pieces, key=sort_key):
        candidate_packs = [
            pack_id
            for pack_id in range(len(pack_sizes))
            if pack_sizes[pack_id] + size <= capacity
            and (source is None or sources[pack_id].count(source) < max_per_source)
            and (cluster is None or cluster not in clusters[pack_id])
        ]
        pack_id = max(
            candidate_packs, key=pack_sizes.__getitem__, default=len(pack_sizes)
        )
        pack_sizes += [0] * (pack_id == len(pack_sizes))
        placements.append((doc_id, start, size, pack_id, pack_sizes[pack_id]))
        pack_sizes[pack_id] += size
        sources[pack_id].append(source)
        clusters[pack_id].append(cluster)
    return placements


def group_and_validate_packs(pieces: list, capacity: int) -> dict[int, list]:
    packs = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.pack_offset, piece.n_tokens)):
        packs[piece.pack_id].append(piece)
    for pack_pieces in packs.values():
        *offsets, size = itertools.accumulate(
            (piece.n_tokens for piece in pack_pieces), initial=0
        )
        assert [
            piece.pack_offset for piece in pack_pieces
        ] == offsets and size <= capacity
        for column in ("source", "cluster"):
            values = [
                piece[column] for piece in pack_pieces if piece[column] is not None
            ]
            assert len(values) == len(set(values))
    return packs


def count_tokens_per_document(pieces: list) -> Counter:
    totals = Counter()
    for piece in pieces:
        totals[piece.doc_id] += piece.n_tokens
    return totals


@pytest.mark.parametrize("max_per_source", [1, 2])
def test_placements_match_best_fit_reference(frame, max_per_source):
    items = generate_random_items(400)
    packed = pack_best_fit(
        frame(ITEMS_SCHEMA, items),
        "length",
        "cluster",
        capacity=100,
        max_per_source=max_per_source,
    )
    placements = packed.select(
        "doc_id", "token_start", "n_tokens", "pack_id", "pack_offset"
    )
    assert_rows(placements, compute_reference_placements(items, 100, max_per_source))


@pytest.mark.parametrize(
    ("source", "cluster"), [("hot", None), (None, 0)], ids=["one source", "one cluster"]
)
def test_pack_count_is_minimal_when_a_third_of_documents_conflict(
    frame, source, cluster
):
    rng = random.Random(7)
    lengths = [
        min(int(rng.lognormvariate(6.4, 0.9)), CAPACITY - 1) for _ in range(1500)
    ]
    items = [
        (n, length, *((None, None) if n % 3 else (source, cluster)))
        for n, length in enumerate(lengths)
    ]
    pieces = pack_best_fit(frame(ITEMS_SCHEMA, items), "length", "cluster").collect()
    assert count_tokens_per_document(pieces) == dict(enumerate(lengths))
    # Lower bound: one pack per conflicting document, plus one per other document too long to share with any of them.
    min_packs = sum(
        n % 3 == 0 or length + min(lengths[::3]) > CAPACITY
        for n, length in enumerate(lengths)
    )
    assert len(group_and_validate_packs(pieces, CAPACITY)) == min_packs


def test_groups_are_bounded_and_deterministic_when_a_third_of_rows_are_duplicates(
    frame,
):
    items = generate_random_items(600) + [(-1, 10, "hot", 0)] * 301
    first_run, second_run = (
        pack_best_fit(
            frame(ITEMS_SCHEMA, items).repartition(n),
            "length",
            "cluster",
            capacity=130,
            group_size=100,
        ).collect()
        for n in (1, 5)
    )
    group_and_validate_packs(first_run, 130)
    assert Counter(first_run) == Counter(second_run)
    assert count_tokens_per_document(first_run) == {
        **{n: length for n, length, _, _ in items},
        -1: 3010,
    }
    assert max(Counter(piece.pack_id >> 32 for piece in first_run).values()) < 130


def test_sample_packing_preserves_all_tokens_with_high_utilization(spark, small_dir):
    pieces = packed_documents(spark, small_dir).collect()
    token_counts = dict(
        stored_token_digests(spark, small_dir).select("doc_id", "n_tokens").collect()
    )
    assert count_tokens_per_document(pieces) == token_counts
    assert sum(token_counts.values()) >= 0.97 * CAPACITY * len(
        group_and_validate_packs(pieces, CAPACITY)
    )


def test_packs_all_edge_case_rows(frame):
    docs = frame(DOCS_SCHEMA, generate_edge_case_docs()).selectExpr(
        "*", "NULL AS source", "1 AS cluster", "2 AS count"
    )
    pieces = pack_texts(docs).collect()
    group_and_validate_packs(pieces, CAPACITY)
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        n for n, _ in generate_edge_case_docs()
    )
    assert (
        count_tokens_per_document(pieces)[901]
        == count_tokens_per_document(pieces)[902]
        == 1
    )


def test_handles_null_or_nonpositive_lengths_and_empty_input(frame):
    items = frame(
        ITEMS_SCHEMA, [(1, None, None, None), (2, -5, None, None), (3, 0, None, None)]
    )
    packed = pack_best_fit(items, "length", "cluster")
    assert_rows(
        packed.select("doc_id", "n_tokens", "pack_id"), [(n, 0, 0) for n in (1, 2, 3)]
    )
    assert pack_best_fit(frame(ITEMS_SCHEMA, []), "length", "cluster").isEmpty()

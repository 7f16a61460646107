"""Test SimHash near-duplicate groups against brute-force pairwise fingerprint comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from starloom.llm.golay import error_patterns, fuzzy_keys, nearby_codewords
from starloom.llm.queries import simhash_groups
from starloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.comparing import assert_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    ascii_lower,
    replace_words,
    find_connected_components,
    generate_edge_case_docs,
    generate_text,
    build_ngrams,
    load_sample_texts,
    split_on_whitespace,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = build_ngrams(words, 3) or ([words] if words else [])
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0)
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_near_duplicate_pairs(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_reference_groups(rows) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    distinct_fingerprints = {value for _, value in fingerprints}
    groups = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 2)
    )
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if n is not None and other in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_each_word_has_one_or_six_nearby_golay_codewords():
    words = np.random.default_rng(0).integers(1 << 23, size=2000)
    assert {len(set(row)) for row in nearby_codewords(words).tolist()} == {1, 6}


@pytest.mark.parametrize("max_distance", [2, 3])
def test_fingerprints_within_max_distance_share_a_fuzzy_key(max_distance):
    error_masks = error_patterns(64, max_distance)
    for fingerprint in np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, size=200 if max_distance == 2 else 3
    ):
        keys = fuzzy_keys(fingerprint ^ error_masks, max_distance)
        assert np.isin(keys, keys[0]).any(axis=1).all()


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(2, 1), (2, 8), (2, 1000), (3, 8)]
)
def test_skewed_buckets_preserve_connected_components(
    frame, max_distance, crowded_bucket
):
    rng = random.Random(2)
    cluster_centers = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 6)))
        for _ in range(400)
    )
    fingerprints = {
        to_signed_int64(rng.choice(cluster_centers) ^ mask) for mask in flip_masks
    }
    edges = link_fingerprints(
        frame("fingerprint long", zip(fingerprints)), max_distance, crowded_bucket
    ).distinct()
    assert find_connected_components(
        fingerprints, edges.collect()
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_sample_groups_match_brute_force(spark, small_dir):
    expected = compute_reference_groups(load_sample_texts(small_dir).items())
    assert_rows(
        simhash_groups(spark, small_dir),
        [(n, f"{value:016x}", min_doc_id) for n, value, min_doc_id in expected],
    )


def test_edge_case_groups_match_brute_force(frame, as_if_large):
    rows = [*generate_edge_case_docs(), (1, "one"), (2, "A b"), (3, "a  B\n")]
    docs = frame(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS fingerprint", "2 AS rank", "3 AS component_id"
    )
    assert_rows(
        near_duplicate_groups(docs),
        [
            (n, to_signed_int64(value), min_doc_id)
            for n, value, min_doc_id in compute_reference_groups(rows)
        ],
    )


def test_deduplication_keeps_exactly_one_complete_row_per_group(frame):
    text = generate_text(1, 20_000)
    other_text = generate_text(2, 60)
    rows = [
        (5, text, "b"),
        (5, text, "a"),
        (9, replace_words(text, 7), "c"),
        (None, text, "d"),
        (None, other_text, "e"),
    ]
    docs = frame(f"{DOCS_SCHEMA}, row string", [*rows, (3, None, "f"), (4, "", "g")])
    assert_rows(
        drop_near_duplicates(docs),
        [(5, text, "a"), (None, other_text, "e"), (3, None, "f")],
    )


def test_empty_input_returns_no_groups(frame):
    assert near_duplicate_groups(frame(DOCS_SCHEMA, [])).isEmpty()

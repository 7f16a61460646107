"""Test greedy string tiling against the textbook algorithm, and detection of injected benchmark items."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.decontamination import (
    benchmark_matches,
    flag_contamination,
    greedy_tiles,
)
from starloom.llm.queries import contamination_flags
from tests.comparing import assert_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    extract_alphanumeric_words,
    generate_edge_case_docs,
    generate_text,
    build_ngrams,
    load_sample_texts,
)

ITEMS_SCHEMA = "item_id long, text string"


def compute_reference_tiles(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(item_start: int, doc_start: int) -> int:
        return sum(
            1
            for _ in itertools.takewhile(
                lambda pair: pair[0] == pair[1], zip(item[item_start:], doc[doc_start:])
            )
        )

    while True:
        matches = (
            (i, j, get_match_length(i, j))
            for i, a in enumerate(item)
            for j, b in enumerate(doc)
            if a == b
        )
        item_start, doc_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        tiles.append((item_start, doc_start, length))
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            object()
        ] * length, [object()] * length


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.lists(st.integers(1, 3), max_size=60),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(item, doc, min_match):
    tiles = greedy_tiles(np.array(item, np.uint64), np.array(doc, np.uint64), min_match)
    assert tiles == compute_reference_tiles(item, doc, min_match)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_detects_reordered_and_reformatted_items(frame, block_bytes):
    first, second, third, fourth = (generate_text(seed, 6) for seed in "abcd")
    item = f"{first}. {second}? {third}, {fourth}!"
    repetitive_item = "ha " * 30
    items = [
        (1, item),
        (1, item),
        (2, generate_text("absent", 30)),
        (3, "too short"),
        (4, None),
        (None, repetitive_item),
    ]
    docs = [
        (1, f"{generate_text(1, 10)} {item}"),
        (2, f"{fourth} x {second.replace('a', 'A')}\n\n({first}) -- y {third}"),
        (3, f"{first} {second}"),
        (4, f"{first} x " * 4),
        (5, "too short"),
        (6, "ha " * 5000),
    ]
    matches = benchmark_matches(
        frame(DOCS_SCHEMA, docs), frame(ITEMS_SCHEMA, items), block_bytes=block_bytes
    )
    assert sorted(
        (doc_id, item_id, coverage, sorted(tiles))
        for doc_id, item_id, coverage, tiles in matches.collect()
    ) == [
        (1, 1, 1.0, [(0, 10, 24)]),
        (2, 1, 1.0, [(0, 13, 6), (6, 7, 6), (12, 20, 6), (18, 0, 6)]),
        (3, 1, 0.5, [(0, 0, 12)]),
        (6, None, 1.0, [(0, 0, 30)]),
    ]


def test_sample_flags_match_brute_force(spark, small_dir):
    items = {
        n: extract_alphanumeric_words(text)
        for n, text in load_sample_texts(small_dir, "benchmark").items()
    }
    item_ngrams = {n: set(build_ngrams(item, 5)) for n, item in items.items()}
    expected = []
    for doc_id, text in load_sample_texts(small_dir).items():
        words = extract_alphanumeric_words(text)
        doc_ngrams = set(build_ngrams(words, 5))
        tiles_by_item = {
            n: compute_reference_tiles(items[n], words, 5)
            for n in sorted(items)
            if item_ngrams[n] & doc_ngrams
        }
        coverage = {
            n: sum(tile[2] for tile in tiles) / len(items[n])
            for n, tiles in tiles_by_item.items()
        }
        best_item_id = max(
            (n for n in coverage if coverage[n] >= 0.5), key=coverage.get, default=None
        )
        expected.append(
            (
                doc_id,
                best_item_id is not None,
                coverage.get(best_item_id, 0.0),
                best_item_id,
            )
        )
    assert any(row[1] for row in expected)
    assert_rows(contamination_flags(spark, small_dir).drop("tiles"), expected)


def test_edge_case_rows_are_preserved_and_flagged_independently(frame, as_if_large):
    leaked = {generate_text("twice", 70): 1, generate_text("no id", 70): 3}
    docs = frame(DOCS_SCHEMA, generate_edge_case_docs()).selectExpr(
        "*", "'old' AS coverage", "7 AS best"
    )
    items = frame(
        ITEMS_SCHEMA,
        [(2, generate_text("twice", 70)), *((n, text) for text, n in leaked.items())],
    )
    flagged = flag_contamination(docs, items).select(
        "doc_id", "contaminated", "item_id", "coverage", "best"
    )
    assert_rows(
        flagged,
        [
            (n, text in leaked, leaked.get(text), float(text in leaked), 7)
            for n, text in generate_edge_case_docs()
        ],
    )


def test_empty_input_returns_no_matches(frame):
    rows = [(1, generate_text(1, 20))]
    assert_rows(
        flag_contamination(frame(DOCS_SCHEMA, rows), frame(ITEMS_SCHEMA, [])).select(
            "contaminated"
        ),
        [(False,)],
    )
    assert flag_contamination(
        frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, rows)
    ).isEmpty()

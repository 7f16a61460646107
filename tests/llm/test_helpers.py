"""Test word splitting, rolling hashes and connected components against pure Python implementations."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.components import EDGE_SCHEMA, connected_components
from starloom.llm.words import ALPHANUMERIC, Words, rolling_hashes, slice_by_bytes
from tests.comparing import assert_rows
from tests.llm.texts import (
    extract_alphanumeric_words,
    find_connected_components,
    build_ngrams,
    split_on_whitespace,
)

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(st.lists(st.none() | st.text("aZ9 \n\x0b_é\u00a0😀", max_size=12), max_size=6))
def test_word_splitting_matches_regex_reference(texts):
    batch = pa.array(["left out", *texts], pa.string())[1:]
    for words, split in (
        (Words(batch), split_on_whitespace),
        (Words(batch, ALPHANUMERIC, lower=True), extract_alphanumeric_words),
    ):
        codes, vocabulary = words.encoded()
        expected = [word for text in texts for word in split(text)]
        assert [
            word.decode() for word in vocabulary.take(codes).to_pylist()
        ] == expected
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        assert words.spaced()[0].decode() == "".join(f"{word} " for word in expected)
    assert [
        text
        for batch_slice in slice_by_bytes(batch, 7)
        for text in batch[batch_slice].to_pylist()
    ] == texts


@deterministic_settings
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 5))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(values, length):
    hashes = rolling_hashes(np.array(values, np.uint64), length).tolist()
    ngrams = build_ngrams(values, length)
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@pytest.mark.parametrize("links_per_task", [1000, 60])
def test_connected_components_are_independent_of_edge_partitioning(
    frame, links_per_task
):
    rng = random.Random(1)
    path_nodes = rng.sample(range(-500, 0), 60)
    edges = [
        *build_ngrams(path_nodes, 2),
        *(rng.sample(range(200), 2) for _ in range(90)),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        frame(EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges]), links_per_task
    )
    assert_rows(
        result,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )

"""Test passage deduplication against brute-force comparison of all paragraphs and sliding windows."""

from __future__ import annotations

import itertools
import random

import pytest

from starloom.llm.minhash import cluster_sets, rare_shingle_buckets, tune_bands
from starloom.llm.queries import texts_without_repeats
from starloom.llm.substrings import remove_repeated_passages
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


def find_similar_pairs(sets: dict) -> list[tuple]:
    pairs = (
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if not sets[a].isdisjoint(sets[b])
    )
    return [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]


def compute_reference_removals(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return the word positions that should be removed from each document."""
    removed_positions = {doc_id: set() for doc_id in texts}
    first_doc_by_window = {}
    paragraph_shingles = {}
    for doc_id, text in sorted(texts.items()):
        for start, window in enumerate(
            build_ngrams(split_on_whitespace(ascii_lower(text)), 50)
        ):
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                removed_positions[doc_id].update(range(start, start + 50))
        start = 0
        for words in map(split_on_whitespace, ascii_lower(text).split("\n")):
            if len(words) >= 50:
                paragraph_shingles[doc_id, start, start + len(words)] = set(
                    build_ngrams(words, 5)
                )
            start += len(words)
    for (doc_id, start, end), component in find_connected_components(
        paragraph_shingles, find_similar_pairs(paragraph_shingles)
    ).items():
        if min(component)[0] < doc_id:
            removed_positions[doc_id].update(range(start, end))
    return removed_positions


def test_tuned_bands_meet_target_recall():
    bands, rows = tune_bands(similarity=0.8, recall=0.999, max_hashes=128)
    assert (
        bands * rows <= 128
        and 1 - (1 - 0.8**rows) ** bands >= 0.999
        and 1 - (1 - 0.2**rows) ** bands < 0.01
    )
    with pytest.raises(ValueError):
        tune_bands(similarity=0.1, recall=0.999, max_hashes=4)


def test_sample_removals_match_brute_force(spark, tiny_dir):
    texts = load_sample_texts(tiny_dir)
    expected = compute_reference_removals(texts)
    result = texts_without_repeats(spark, tiny_dir).collect()
    assert len(result) == len(texts) and any(expected.values())
    for row in result:
        removed_positions, words = expected[row.doc_id], split_on_whitespace(
            texts[row.doc_id]
        )
        assert {
            n for span in row.removed_spans for n in range(*span)
        } == removed_positions and row.removed_words == len(removed_positions)
        assert split_on_whitespace(row.text) == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        assert removed_positions or row.text == texts[row.doc_id]


def test_removes_duplicate_passages_at_any_position_and_preserves_other_text(
    frame, as_if_large
):
    passage = generate_text("a", 50)
    short_passage = generate_text("b", 49)
    paragraph = generate_text("c", 94)
    self_repeated = generate_text("d", 60)
    variant_at_threshold = replace_words(paragraph, 20, 40)
    cases = [
        (
            1,
            f"{generate_text(1, 30)} {passage} {generate_text(2, 30)} {short_passage} end",
            ...,
            None,
        ),
        (
            2,
            f"{generate_text(3, 300)} {passage}  {generate_text(4, 300)}",
            f"{generate_text(3, 300)} {generate_text(4, 300)}",
            1,
        ),
        (
            3,
            "Before\n" + passage.replace(" ", "\n").replace("a", "A") + " after",
            "Before\nafter",
            1,
        ),
        (4, f"start {short_passage} stop", ..., None),
        (5, paragraph, ..., None),
        (6, f"Title\n{variant_at_threshold}\nFooter ", "Title\nFooter ", 5),
        (7, replace_words(variant_at_threshold, 60, 80), "", 5),
        (8, replace_words(paragraph, 10, 50, 70, tag="far"), ..., None),
        (9, f"{self_repeated}\n{self_repeated}", ..., None),
        (None, f"{self_repeated}\ntail", "tail", 9),
        *((doc_id, text, ..., None) for doc_id, text in generate_edge_case_docs()),
    ]
    docs = frame(DOCS_SCHEMA, [case[:2] for case in cases]).selectExpr(
        "*", "1 AS removed_words", "2 AS row", "3 AS spans"
    )
    expected = [
        (n, text if expected_text is ... else expected_text, first_doc_id, 2, 3)
        for n, text, expected_text, first_doc_id in cases
    ]
    assert_rows(
        remove_repeated_passages(docs).select(
            "doc_id", "text", "repeats_doc_id", "row", "spans"
        ),
        expected,
    )


@pytest.mark.parametrize("tile_side", [7, 1024])
def test_skewed_bucket_components_match_brute_force(frame, tile_side):
    rng = random.Random(3)
    starts = {rng.getrandbits(63) - 2**62: rng.randrange(400) for _ in range(120)}
    shingle_sets = {
        digest: set(range(start, start + rng.randint(36, 50)))
        for digest, start in starts.items()
    }
    bucket_members = frame(
        "band long, digest long, pivot long",
        [(0, digest, max(shingle_sets)) for digest in shingle_sets],
    )
    shingles = frame(
        "digest long, shingles array<long>",
        [(digest, list(shingle_set)) for digest, shingle_set in shingle_sets.items()],
    )
    components = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    expected = [
        (digest, min(component))
        for digest, component in components.items()
        if digest != min(component)
    ]
    assert_rows(cluster_sets(bucket_members, shingles, 0.8, tile_side), expected)


def test_rare_shingle_buckets_exclude_dissimilar_template_variants(frame):
    template = list(range(-40, 0))
    variants = [(n, [*template, *range(100 * n, 100 * n + 8)]) for n in range(300)]
    near_duplicate = (1000, [*variants[7][1][:-1], 99_999])
    buckets = rare_shingle_buckets(
        frame("digest long, shingles array<long>", [*variants, near_duplicate]), 0.8
    )
    assert_rows(buckets.select("digest").distinct(), [(7,), (1000,)])


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_passages(frame(DOCS_SCHEMA, [])).isEmpty()

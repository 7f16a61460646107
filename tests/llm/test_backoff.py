"""Test Stupid Backoff scores against a dictionary-based implementation of the recursive definition."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from starloom.llm.backoff import backoff_scores
from starloom.llm.queries import language_model_scores
from tests.comparing import assert_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    extract_alphanumeric_words,
    generate_edge_case_docs,
    generate_text,
    build_ngrams,
    load_sample_texts,
)


def compute_reference_scores(rows, order: int = 3) -> list[tuple]:
    def count_ngrams(words: list[str]) -> Counter:
        return Counter(
            ngram
            for length in range(1, order + 1)
            for ngram in build_ngrams(words, length)
        ) + Counter({(): len(words)})

    corpus_counts, result = Counter(), []
    for _, text, is_training in rows:
        corpus_counts.update(
            count_ngrams(extract_alphanumeric_words(text)) if is_training else {}
        )
    for doc_id, text, is_training in rows:
        words, log_score, matches_by_order = (
            extract_alphanumeric_words(text),
            0.0,
            [0] * (order + 1),
        )
        doc_counts = count_ngrams(words) if is_training else Counter()
        for end in range(1, len(words) + 1):
            ngram, penalty = tuple(words[max(end - order, 0) : end]), 1.0
            while len(ngram) > 1 and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, penalty = ngram[1:], penalty * 0.4
            count = corpus_counts[ngram] - doc_counts[ngram]
            context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            log_score += math.log10(penalty * max(count, 1) / max(context_count, 1))
            matches_by_order[len(ngram) if count else 0] += 1
        result.append(
            (
                doc_id,
                len(words),
                log_score,
                10 ** (-log_score / len(words)) if words else None,
                matches_by_order,
            )
        )
    return result


def test_sample_scores_match_reference(spark, tiny_dir):
    rows = [
        (doc_id, text, True) for doc_id, text in load_sample_texts(tiny_dir).items()
    ]
    assert_rows(language_model_scores(spark, tiny_dir), compute_reference_scores(rows))


@pytest.mark.parametrize("order", [1, 4])
def test_scores_are_independent_of_chunking_and_trained_on_flagged_rows_only(
    frame, as_if_large, order
):
    rows = [
        (
            n,
            f"{generate_text(n % 7, 30)} {generate_text(n, 10)}",
            None if n == 3 else n % 5 > 0,
        )
        for n in range(40)
    ]
    docs = frame(f"{DOCS_SCHEMA}, curated boolean", rows).repartition(3)
    assert_rows(
        backoff_scores(docs, "curated", order, chunk_bytes=500),
        compute_reference_scores(rows, order),
    )


def test_salted_buckets_count_skewed_ngrams_exactly(frame, as_if_large):
    rows = [
        (n, f"{generate_text('everywhere', 8)} {generate_text(n % 5, 12)}", n % 4 > 0)
        for n in range(14)
    ] + [(14, None, True)]
    docs = frame(f"{DOCS_SCHEMA}, curated boolean", rows).repartition(3)
    assert_rows(
        backoff_scores(docs, "curated", order=2, chunk_bytes=50, fan_in=3),
        compute_reference_scores(rows, 2),
    )


def test_edge_case_scores_match_reference(frame):
    docs = frame(DOCS_SCHEMA, generate_edge_case_docs()).selectExpr(
        "*", "false AS trains", "1 AS chunk"
    )
    assert_rows(
        backoff_scores(docs),
        compute_reference_scores([(*row, True) for row in generate_edge_case_docs()]),
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, "all alone")]],
    ids=["empty", "no words", "one document"],
)
def test_scores_empty_or_single_document_corpus(frame, rows):
    assert_rows(
        backoff_scores(frame(DOCS_SCHEMA, rows)),
        compute_reference_scores([(*row, True) for row in rows]),
    )

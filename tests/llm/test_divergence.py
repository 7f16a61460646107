"""Test quality rules against reference SQL, labels and synthetic low-quality text."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm.divergence import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from starloom.llm.expected_sql import BASE_QUALITY_COUNTS
from starloom.llm.queries import quality_verdicts, read_table
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_leading_columns_match_sql,
    generate_edge_case_docs,
    generate_text,
)

DOCS_WITH_LANG_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[4, 4, 0], [0, 0, 9], [3, 0, 3]]), [0.5, 0.5, 0]
    )
    assert distances == pytest.approx([0, 1, 0.5**0.5])


def test_sample_verdicts_match_sql_and_labels(spark, small_dir):
    verdicts = quality_verdicts(spark, small_dir)
    assert_leading_columns_match_sql(verdicts, BASE_QUALITY_COUNTS, small_dir)
    labeled = verdicts.join(read_table(spark, small_dir, "labels"), "doc_id").toPandas()
    assert not (labeled.kept & labeled.base_failed).any()
    pass_rates = labeled[~labeled.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


def test_edge_case_counts_match_sql(spark, frame, tmp_path):
    # Synthetic texts with duplicate lines and n-grams, and with repeated words exactly at and just over the threshold.
    synthetic_texts = [
        "a b\na b\n \n \na b \n\na b",
        "x x x x",
        "a b c A b c #*$%&|<>!",
        "p q r\np q r s",
    ]
    synthetic_texts += [
        f"{generate_text(1, 15)} {generate_text(1, 15)} {generate_text(2, count)}"
        for count in (29, 30)
    ]
    texts = [
        *synthetic_texts,
        generate_text(3, 49),
        generate_text(3, 50),
        *(text for _, text in generate_edge_case_docs()),
    ]
    frame(
        DOCS_WITH_LANG_SCHEMA, [(n, text, None) for n, text in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    verdicts = quality_verdicts(spark, str(tmp_path))
    assert_leading_columns_match_sql(verdicts, BASE_QUALITY_COUNTS, str(tmp_path))
    assert verdicts.where(
        "n_words = 0 AND (kept OR char_distance IS NOT NULL)"
    ).isEmpty()


def test_rejects_texts_that_diverge_from_every_language_reference(frame):
    def to_cyrillic(text: str) -> str:
        return text.translate(
            {
                letter: letter - ord("a") + ord("а")
                for letter in range(ord("a"), ord("z") + 1)
            }
        )

    corpus = [(n, generate_text(n, 300), "en") for n in range(8)] + [
        (n, to_cyrillic(generate_text(n, 300)), None) for n in range(8)
    ]
    # Synthetic low-quality texts: all caps, symbols, numbers and keyword stuffing.
    keyword_stuffed = generate_text(22, 150).replace(" ", " with ")
    low_quality_texts = [
        generate_text(20, 300).upper(),
        generate_text(21, 300).replace(" ", "$$$ "),
        " ".join(map(str, range(300))),
        keyword_stuffed,
    ]
    references = fit_references(
        frame(
            DOCS_WITH_LANG_SCHEMA,
            [
                *corpus,
                (20, low_quality_texts[0], "en"),
                (21, low_quality_texts[1], "rare"),
            ],
        )
    )
    assert [reference.lang for reference in references] == [None, "en"]

    clean_rows = [
        (1, generate_text(30, 200), "wrong"),
        (1, generate_text(30, 200), "wrong"),
        (None, to_cyrillic(generate_text(31, 200)), "en"),
    ]
    docs = frame(
        DOCS_WITH_LANG_SCHEMA,
        [*clean_rows, *((2, text, "en") for text in low_quality_texts)],
    ).selectExpr("*", "'old' AS kept")
    verdicts = evaluate_quality(docs, references)
    expected = [
        (1, False, True),
        (1, False, True),
        (None, False, True),
        *[(2, False, False)] * 4,
    ]
    assert_rows(verdicts.select("doc_id", "base_failed", "kept"), expected)
    plan = get_executed_plan(verdicts.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_falls_back_to_base_rules_without_references(frame):
    assert fit_references(frame(DOCS_WITH_LANG_SCHEMA, [])) == []
    assert evaluate_quality(frame(DOCS_SCHEMA, []), []).isEmpty()
    verdicts = evaluate_quality(
        frame(DOCS_SCHEMA, [(1, generate_text(1, 50)), (2, None)]), []
    )
    assert_rows(
        verdicts.select("doc_id", "kept", "word_distance"),
        [(1, True, None), (2, False, None)],
    )


def test_raises_when_max_languages_is_exceeded(frame):
    docs = frame(
        DOCS_WITH_LANG_SCHEMA, [(n, generate_text(n, 60), str(n)) for n in range(3)]
    )
    with pytest.raises(ValueError, match="languages"):
        fit_references(docs, min_documents=1, max_languages=2)

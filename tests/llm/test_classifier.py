"""Test the subword classifier against held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm.classifier import TrainingConfig, classify, train_classifier
from starloom.llm.queries import quality_scores, read_table
from tests.comparing import assert_rows, to_tuples
from tests.llm.texts import DOCS_SCHEMA, generate_edge_case_docs, generate_text

LABELS_SCHEMA = "doc_id long, label int"
SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=12)


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    scores = quality_scores(spark, small_dir)
    labels = read_table(spark, small_dir, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(quality_scores(spark, str(tmp_path)), to_tuples(scores.toArrow()))


def test_subword_features_generalize_to_unseen_words(frame):
    suffixes = ["ung", "ción", "ness"]
    rows = [
        (
            n,
            " ".join(
                f"{word}{n}{suffixes[n % 3]}" for word in generate_text(n, 20).split()
            ),
        )
        for n in range(90)
    ]
    docs = frame(DOCS_SCHEMA, rows)
    labels = frame(LABELS_SCHEMA, [(n, n % 3) for n in range(60)])
    scored = classify(
        docs.where("doc_id >= 60"),
        train_classifier(docs, labels, TrainingConfig(classes=3)),
    ).collect()
    assert [np.argmax(row.probabilities) for row in scored] == [
        row.doc_id % 3 for row in scored
    ]


def test_training_and_scoring_handle_edge_case_rows(frame):
    docs = frame(DOCS_SCHEMA, generate_edge_case_docs()).selectExpr(
        "*", "1 AS probabilities", "2 AS label"
    )
    labels = frame(
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(901, 909)]
        + [(908, 1), (None, 1), (904, None), (905, 7), (5, 0)],
    )
    scored = classify(
        docs, train_classifier(docs, labels, SMALL_TRAINING_CONFIG)
    ).collect()
    assert [(row.doc_id, row.text, row.label) for row in scored] == [
        (*row, 2) for row in generate_edge_case_docs()
    ]
    assert all(
        min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(1)
        for row in scored
    )
    assert (
        len(
            {tuple(row.probabilities) for row in scored if not (row.text or "").strip()}
        )
        == 1
    )


@pytest.mark.parametrize("bound", [{"max_rows": 0}, {"max_bytes": 3}])
def test_probabilities_are_uniform_without_training_examples(frame, bound):
    docs = frame(DOCS_SCHEMA, [(1, "some text")])
    model = train_classifier(
        docs, frame(LABELS_SCHEMA, [(1, 1)]), TrainingConfig(bucket_bits=8, **bound)
    )
    assert_rows(classify(docs, model).select("probabilities"), [([0.5, 0.5],)])


def test_empty_input_returns_no_scores(frame):
    docs = frame(DOCS_SCHEMA, [])
    assert classify(
        docs, train_classifier(docs, frame(LABELS_SCHEMA, []), SMALL_TRAINING_CONFIG)
    ).isEmpty()

"""Test license signatures, the keyword prefilter and overlap resolution. All license notices are synthetic."""

from __future__ import annotations

import re
from importlib import resources

from starloom.llm.expected_sql import LICENSE_PHRASE_POSITIONS
from starloom.llm.licenses import (
    Detection,
    built_in_signatures,
    resolve_overlaps,
    scan_licenses,
)
from starloom.llm.queries import LICENSE_PHRASES, license_labels
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    extract_alphanumeric_words,
    assert_leading_columns_match_sql,
    generate_edge_case_docs,
    generate_text,
)


def load_rule_examples() -> list[tuple[str, str]]:
    lines = (
        resources.files("starloom.llm")
        .joinpath("license_signatures.csv")
        .read_text("utf-8")
        .splitlines()
    )
    return [
        (line.split("; ")[0], line.split("; ")[-1])
        for line in lines
        if line and not line.startswith("#")
    ][1:]


def detect_without_prefilter(text: str) -> list[Detection]:
    normalized = f" {' '.join(extract_alphanumeric_words(text))} "
    return [
        Detection(
            rule.label,
            rule.priority,
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end(1)),
        )
        for rule in built_in_signatures()
        for match in re.finditer(f" (?=({rule.pattern}) )", normalized)
    ]


def test_every_rule_matches_its_example_and_prefilter_drops_no_matches(frame):
    examples = load_rule_examples()
    rules = built_in_signatures()
    assert len(rules) == len(examples) > 200
    for rule, (_, example) in zip(rules, examples):
        match = re.search(
            f" (?:{rule.pattern}) ",
            f" {' '.join(extract_alphanumeric_words(example))} ",
        )
        assert match and rule.keyword in match[0], rule
    for row in scan_licenses(frame("label string, text string", examples)).collect():
        assert row.label in row.labels and row.detections == resolve_overlaps(
            detect_without_prefilter(row.text)
        ), row


def test_resolves_overlaps_by_span_then_priority_then_rule_order():
    outer = Detection("outer", 10, 0, 5)
    inner = Detection("inner", 99, 1, 3)
    low_priority = Detection("weak", 10, 6, 9)
    high_priority = Detection("strong", 20, 8, 11)
    adjacent = Detection("beyond", 5, 11, 12)
    earlier = Detection("earlier", 50, 21, 24)
    later = Detection("later", 50, 20, 22)
    assert resolve_overlaps(
        [inner, outer, low_priority, high_priority, adjacent, earlier, later, earlier]
    ) == [outer, high_priority, adjacent, earlier]


def test_phrase_matches_are_reported_when_detections_are_suppressed(frame):
    cases = [
        (
            "GNU Lesser General Public License, version 3",
            [("gpl", 2)],
            ["lgpl-3.0"],
            ["gpl", "lgpl-3.0"],
            0.8,
        ),
        (
            "CC-BY-NC-SA\ncc_by",
            [("cc-by", 0), ("cc-by", 4)],
            ["cc-by-nc-sa"],
            ["cc-by", "cc-by-nc-sa"],
            0.8,
        ),
        ("sent cc by mail", [("cc-by", 1)], [], ["cc-by"], 0.5),
        (
            "Écc by; small rights reserved; Kaffee mit Milch; submit licenses",
            [],
            [],
            [],
            0.0,
        ),
        (
            f"{generate_text(1, 200_000)} ALL rights,\nreserved",
            [("reserved", 200_000)],
            ["reserved"],
            ["reserved"],
            0.8,
        ),
    ]
    scanned = scan_licenses(
        frame("text string", [case[:1] for case in cases]), LICENSE_PHRASES
    )
    assert (
        scanned.select(
            "text", "phrases", "detections.label", "labels", "score"
        ).collect()
        == cases
    )


def test_sample_labels_match_sql_without_shuffle(spark, small_dir):
    labels = license_labels(spark, small_dir)
    assert "Exchange" not in get_executed_plan(labels)
    assert_leading_columns_match_sql(labels, LICENSE_PHRASE_POSITIONS, small_dir)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row.labels for row in labels.collect()
    }


def test_edge_case_rows_and_empty_input_have_no_detections(frame):
    scanned = scan_licenses(
        frame(DOCS_SCHEMA, generate_edge_case_docs()).selectExpr(
            "*", "1 AS labels", "2 AS phrases"
        ),
        LICENSE_PHRASES,
    )
    expected = [
        (doc_id, len(extract_alphanumeric_words(text)), [], 0.0)
        for doc_id, text in generate_edge_case_docs()
    ]
    assert_rows(scanned.select("doc_id", "n_words", "labels", "score"), expected)
    assert scan_licenses(frame(DOCS_SCHEMA, []), signatures=[]).isEmpty()

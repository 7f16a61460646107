"""Detect license statements with ordered signature rules. Documents are scanned independently, without a shuffle.

Each text is tokenized into words. A single Aho-Corasick pass finds keywords, and a signature's regular expression only
runs if its keyword is present. Overlapping detections are then resolved by containment and priority.
"""

from __future__ import annotations

import csv
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import text_udf, with_struct_fields
from starloom.llm.words import ALPHANUMERIC, Words

MAX_PRIORITY = 100

_PHRASE_MATCH = pa.struct({"label": pa.string(), "first_word": pa.int64()})
_DETECTION = pa.struct(
    {
        "label": pa.string(),
        "priority": pa.int64(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
    }
)
_SCAN_RESULT_SCHEMA = """phrases array<struct<label: string, first_word: long>>, n_words long,
    detections array<struct<label: string, priority: long, first_word: long, end_word: long>>"""


class Signature(NamedTuple):
    """A license detection rule.

    ``pattern`` matches whole lowercase words separated by single spaces, and only runs on texts containing ``keyword``.
    ``priority``, up to ``MAX_PRIORITY``, reflects how reliably and specifically a match indicates license ``label``.
    """

    label: str
    priority: int
    keyword: str
    pattern: str


class Detection(NamedTuple):
    label: str
    priority: int
    start: int
    end: int


def built_in_signatures() -> list[Signature]:
    """Load the rules from ``license_signatures.csv`` in file order."""
    lines = (
        resources.files(__package__)
        .joinpath("license_signatures.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = csv.DictReader(
        (line for line in lines if not line.startswith("#")),
        delimiter=";",
        skipinitialspace=True,
    )
    return [
        Signature(row["label"], int(row["priority"]), row["keyword"], row["pattern"])
        for row in rows
    ]


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] | None = None,
    signatures: Sequence[Signature] | None = None,
) -> DataFrame:
    """Add license scan results to every row of ``docs``, replacing columns with the same names.

    * ``n_words``: the number of alphanumeric words, with non-ASCII characters treated as letters and A-Z lowercased;
    * ``phrases``: the ``label`` and zero-based ``first_word`` of every match from ``phrases``, which maps literal
      phrases to labels. These matches are never suppressed;
    * ``detections``: the ``label``, ``priority``, ``first_word`` and ``end_word`` of the matches of ``signatures`` (the
      built-in ones by default) that remain after ``resolve_overlaps``;
    * ``labels``: the sorted, distinct labels from both ``phrases`` and ``detections``;
    * ``score``: the highest priority divided by ``MAX_PRIORITY``, at least 0.5 if a phrase matches, 0 if nothing does.

    Null and empty texts have no words and no matches. Each row is scanned independently, including duplicates.
    """
    rules = built_in_signatures() if signatures is None else list(signatures)
    scan_udf = text_udf(
        partial(_scan, phrases=dict(phrases or {}), signatures=rules),
        _SCAN_RESULT_SCHEMA,
    )
    phrase_score = F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)
    return with_struct_fields(docs, scan_udf("text")).withColumns(
        {
            "labels": sorted_labels(F.concat("phrases.label", "detections.label")),
            "score": F.greatest(
                F.array_max("detections.priority") / MAX_PRIORITY, phrase_score
            ),
        }
    )


def sorted_labels(labels: Column | str) -> Column:
    return F.sort_array(F.array_distinct(labels))


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Return non-overlapping detections in text order. The input must be in rule order.

    A detection contained in a longer one is dropped, e.g. "general public license" within "lesser general public
    license". Remaining overlaps are resolved by highest priority, then by earliest rule.
    """
    sorted_by_span = sorted(
        enumerate(detections),
        key=lambda entry: (entry[1].start, -entry[1].end, -entry[1].priority),
    )
    outermost, max_end = [], 0
    for rule_order, detection in sorted_by_span:
        if detection.end > max_end:
            outermost.append((-detection.priority, rule_order, detection))
            max_end = detection.end
    covered, resolved = bytearray(max_end), []
    for _, _, detection in sorted(outermost):
        if not any(covered[detection.start : detection.end]):
            covered[detection.start : detection.end] = b"\1" * (
                detection.end - detection.start
            )
            resolved.append(detection)
    return sorted(resolved, key=lambda detection: detection.start)


def _scan(
    texts: pa.Array, phrases: Mapping[str, str], signatures: Sequence[Signature]
) -> pa.Array:
    rules_by_keyword = defaultdict(list)
    for rule_id, signature in enumerate(signatures):
        rules_by_keyword[signature.keyword].append(rule_id)
    automaton = ahocorasick.Automaton()
    for keyword, rule_ids in rules_by_keyword.items():
        automaton.add_word(keyword, rule_ids)
    automaton.make_automaton()

    words = Words(texts, ALPHANUMERIC, lower=True)
    rows = []
    joined, offsets = words.spaced()
    for n_words, (start, end) in zip(
        words.counts, itertools.pairwise(offsets[words.offsets])
    ):
        text = " " + joined[start:end].decode(errors="replace")
        phrase_matches = [
            (label, first_word)
            for phrase, label in phrases.items()
            if f" {phrase} " in text
            for first_word, _ in _word_spans(text, re.escape(phrase))
        ]
        candidate_rules = (
            {rule_id for _, rule_ids in automaton.iter(text) for rule_id in rule_ids}
            if rules_by_keyword
            else ()
        )
        detections = [
            Detection(signatures[rule_id].label, signatures[rule_id].priority, *span)
            for rule_id in sorted(candidate_rules)
            for span in _word_spans(text, signatures[rule_id].pattern)
        ]
        rows.append(
            (
                sorted(phrase_matches, key=lambda match: match[1]),
                n_words,
                resolve_overlaps(detections),
            )
        )
    schema = {
        "phrases": pa.list_(_PHRASE_MATCH),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION),
    }
    return pa.array(rows, pa.struct(schema))


def _word_spans(text: str, pattern: str) -> Iterator[tuple[int, int]]:
    """Yield the word spans of all matches, including overlapping ones. ``text`` must have a space around each word."""
    word_idx = char_offset = 0
    for match in re.finditer(f" (?=({pattern}) )", text):
        word_idx = word_idx + text.count(" ", char_offset, match.start())
        char_offset = match.start()
        yield word_idx, word_idx + match[1].count(" ") + 1

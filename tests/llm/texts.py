"""Synthetic documents for the corpus tests, and helpers for validating results against the sample tables."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.comparing import assert_rows

DOCS_SCHEMA = "doc_id long, text string"

_COMMON_WORDS = "the of and to in is that with".split()
_SYLLABLES = "ba do fi gu ka le mo nu pe ri so tu va wi zé".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, a quarter of them stop words. Different seeds share no long n-grams."""
    rng = random.Random(str(seed))
    words = (
        (
            rng.choice(_COMMON_WORDS)
            if i % 4 == 3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(num_words)
    )
    return " ".join(words)


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    return " ".join(
        f"edit{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def generate_edge_case_docs() -> list[tuple[int | None, str | None]]:
    """Return rows covering text and ID edge cases.

    Includes null, empty, blank, very short, non-ASCII and very long texts, null and duplicate IDs, and a duplicate row.
    """
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\n"),
        (904, "One"),
        (905, "ÄÖ\u00a0Zürich\u2003東京 😀\x00\x1f  end\u0085 \n\n x"),
        (906, generate_text("long", 200_000)),
        (907, "w" * 30_000),
        (908, generate_text("twice", 70)),
        (908, generate_text("twice", 70)),
        (908, generate_text("same id", 70)),
        (None, generate_text("no id", 70)),
        (None, None),
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def build_ngrams(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def load_sample_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def assert_leading_columns_match_sql(
    df: DataFrame, sql: str, data_dir: str, table: str = "documents"
) -> None:
    """Assert that the leading columns of ``df`` match the column names and rows DuckDB returns for ``sql``."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = connection.sql(sql)
        assert df.columns[: len(expected.columns)] == expected.columns
        assert_rows(df.select(*expected.columns), expected.fetchall())

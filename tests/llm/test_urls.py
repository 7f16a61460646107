"""Tests for URL filtering by rules and weighted vocabulary. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from starloom.llm.expected_sql import URL_PARTS_AND_RULES
from starloom.llm.queries import URL_RULES, url_verdicts
from starloom.llm.urls import ALLOW, BLOCK, UrlRule, UrlVocabulary, evaluate_urls
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.texts import assert_leading_columns_match_sql


def test_sample_pages_match_reference_sql_without_shuffle(spark, small_dir):
    verdicts_df = url_verdicts(spark, small_dir)
    assert "Exchange" not in get_executed_plan(
        verdicts_df
    ) and "html" not in get_executed_plan(verdicts_df)
    assert_leading_columns_match_sql(
        verdicts_df, URL_PARTS_AND_RULES, small_dir, "pages"
    )
    assert_rows(
        verdicts_df.filter("rule IS NULL").select("verdict").distinct(),
        [(ALLOW,), (BLOCK,)],
    )


def test_longest_matching_rule_takes_precedence_over_terms(frame):
    cases = [
        (
            "https://WWW.Example.NET/en/porn?x=/y#z",
            "www.example.net",
            "/en/porn",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, ALLOW),
        ("x://Ä.org/fr/a://b.net/\n", "Ä.org", "/fr/a://b.net/\n", "org/fr/", ALLOW),
        ("example.net/porn", "", "", None, BLOCK),
        (
            "http://a.org/" + "x-" * 600_000 + "viagra",
            "a.org",
            "/" + "x-" * 600_000 + "viagra",
            None,
            BLOCK,
        ),
        *[("", "", "", None, ALLOW), (None, "", "", None, ALLOW)] * 2,
    ]
    pages_df = frame("url string", [case[:1] for case in cases]).selectExpr(
        "*", "1 AS Host", "2 AS verdict"
    )
    assert_rows(
        evaluate_urls(pages_df, URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )


def test_first_rule_takes_precedence_on_equal_length(frame):
    rules = [UrlRule(ALLOW, "org", "/ab"), UrlRule(BLOCK, "a.org", "/")]
    assert_rows(
        evaluate_urls(frame("url string", [("http://a.org/ab",)]), rules).select(
            "rule"
        ),
        [("org/ab",)],
    )


def test_blocks_urls_with_one_strict_or_multiple_soft_terms(frame):
    cases = [
        ("http://a.example/XXX2", BLOCK),
        ("http://a.example/%70orn", BLOCK),
        ("http://cheap--pills.example/", BLOCK),
        ("http://casino.example/poker", BLOCK),
        ("http://casino.example/casino/casino", ALLOW),
        ("http://essex.example/specialist/alphabets", ALLOW),
        ("http://a.example/free-bonus-track", ALLOW),
    ]
    assert_rows(
        evaluate_urls(frame("url string", [case[:1] for case in cases])).select(
            "url", "verdict"
        ),
        cases,
    )


def test_term_counts_match_regex_reference(frame):
    vocabulary = UrlVocabulary(strict=["aba"], soft={"a": 1.0, "ab": 0.5, "a b": 2.0})
    rng = random.Random(4)
    expected = []
    for url in ("".join(rng.choices("aab-1", k=12)) for _ in range(300)):
        patterns = {
            term: f"(?<![ab])(?={term.replace(' ', '[-1]+')}(?![ab]))"
            for term in ["aba", *vocabulary.soft]
        }
        counts = {
            term: len(re.findall(pattern, url)) for term, pattern in patterns.items()
        }
        soft_terms = sorted(term for term in vocabulary.soft if counts[term])
        blocked = counts["aba"] or (
            len(soft_terms) >= 2 and sum(map(vocabulary.soft.get, soft_terms)) >= 2
        )
        expected.append(
            (url, soft_terms, sum(counts.values()), BLOCK if blocked else ALLOW)
        )
    verdicts_df = evaluate_urls(
        frame("url string", [row[:1] for row in expected]), vocabulary=vocabulary
    )
    assert_rows(
        verdicts_df.select("url", "soft_terms", "term_hits", "verdict"), expected
    )


def test_handles_empty_table_and_empty_vocabulary(frame):
    assert evaluate_urls(frame("url string", [])).isEmpty()
    verdicts_df = evaluate_urls(
        frame("url string", [("porn",)]), vocabulary=UrlVocabulary([], {})
    )
    assert_rows(verdicts_df.select("verdict"), [(ALLOW,)])

"""Expected results of the corpus queries, where they can be expressed in DuckDB SQL. Only the tests run this SQL."""

from __future__ import annotations

from starloom.sources.expected_sql import ascii_lower

URL_PARTS_AND_RULES = f"""
WITH parts AS (
    SELECT page_id, {ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(rule_host, rule_path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def _word_ngrams_sql(text_expr: str, pattern: str) -> str:
    """Build SQL that lists each document's words with their zero-based position and the bigram and trigram there."""
    return f"""
        SELECT doc_id, place, word, word || ' ' || lead(word) OVER onward AS pair,
               word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
              FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS words FROM documents))
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place)"""


_ALPHANUMERIC_NGRAMS = _word_ngrams_sql(
    ascii_lower("text"), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
)
_NON_SPACE_NGRAMS = _word_ngrams_sql("text", r"[^\x20\x09-\x0D]+")

LICENSE_PHRASE_POSITIONS = f"""
SELECT doc_id, count(word) AS n_words, count(found) AS n_base, min(place) FILTER (found IS NOT NULL) AS first_word,
       max(place) FILTER (found IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT found, ',' ORDER BY found), '') AS base_labels
FROM documents
LEFT JOIN (SELECT *, CASE WHEN pair = 'cc by' THEN 'cc-by' WHEN triple = 'general public license' THEN 'gpl'
                          WHEN triple = 'all rights reserved' THEN 'reserved' END AS found
           FROM ({_ALPHANUMERIC_NGRAMS})) USING (doc_id)
GROUP BY doc_id
"""

BASE_QUALITY_COUNTS = rf"""
WITH runs AS ({_NON_SPACE_NGRAMS}),
sizes AS (SELECT doc_id, count(*) AS words, sum(length(word))::BIGINT AS chars FROM runs GROUP BY doc_id),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered
          FROM (FROM runs WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1))
    GROUP BY doc_id),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id)
SELECT doc_id, coalesce(words, 0) AS n_words, coalesce(chars, 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

"""Classify URLs using host and path rules, falling back to weighted keyword matching. No shuffle is required."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import text_udf, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Terms associated with adult, gambling, pharma, spam and piracy sites. A single match blocks a URL.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "sexcam",
    "sex cam",
    "adult x",
    "adult video",
    "online casino",
    "casino win",
    "casino bonus",
    "free bets",
    "free spins",
    "sportsbook",
    "viagra",
    "cialis",
    "cheap pills",
    "no prescription",
    "spam farm",
    "link farm",
    "buy backlinks",
    "buy followers",
    "ads track",
    "warez",
    "keygen",
)
# Weighted terms that also appear in legitimate URLs. Blocking a URL requires multiple distinct terms.
SOFT_TERMS = {
    "adult": 1.0,
    "sex": 1.0,
    "sexy": 1.0,
    "nude": 1.5,
    "erotic": 1.5,
    "escort": 1.5,
    "webcam": 0.5,
    "dating": 0.5,
    "casino": 1.5,
    "poker": 1.0,
    "slots": 1.0,
    "roulette": 1.0,
    "jackpot": 1.0,
    "bet": 1.0,
    "bets": 1.0,
    "betting": 1.5,
    "pills": 1.5,
    "pharmacy": 1.0,
    "steroids": 1.0,
    "weight loss": 1.0,
    "spam": 1.0,
    "ads": 1.0,
    "adserver": 1.5,
    "popunder": 1.5,
    "affiliate": 1.0,
    "click": 0.5,
    "track": 0.5,
    "payday": 1.5,
    "loans": 0.5,
    "replica": 1.0,
    "crack": 1.0,
    "torrent": 1.0,
    "free": 0.5,
    "cheap": 0.5,
    "win": 0.5,
    "bonus": 0.5,
    "buy": 0.5,
    "hot": 0.5,
}

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NON_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class UrlRule:
    """Assigns a ``verdict`` to URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocks URLs with a strict term, or whose distinct soft terms reach ``min_soft_terms`` and ``min_soft_weight``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Classify the ``url`` of every row in ``pages``, adding or replacing the following columns.

    * ``host``: from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; ``path``: from the end of the host
      up to ``?`` or ``#``;
    * ``strict_terms`` and ``soft_terms``: the distinct matched terms, sorted; ``term_hits``: the total match count;
      ``soft_weight``: the total weight of ``soft_terms``;
    * ``rule``: host and path of the longest matching rule (the first listed on a tie), or null;
    * ``verdict``: the matching rule's verdict, falling back to the vocabulary's.

    Terms are matched against the whole URL after percent-decoding and lowercasing. Matches must be delimited by
    non-letters, so ``essex`` does not match ``sex``, and a space in a term matches any run of non-letters. A URL that
    is null or lacks ``://`` has an empty host and path; null and empty URLs are allowed. Rows are evaluated
    independently, including duplicates.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    find_terms = text_udf(
        partial(_find_terms, vocabulary=vocabulary),
        "strict_terms array<string>, soft_terms array<string>, term_hits long, soft_weight double",
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    meets_soft_count = F.size("soft_terms") >= vocabulary.min_soft_terms
    meets_soft_thresholds = meets_soft_count & (
        F.col("soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(rule["verdict"], term_verdict)
    return with_struct_fields(parsed, find_terms(url)).withColumns(
        {"rule": rule["text"], "verdict": verdict}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("text"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<text: string, verdict: string>")
    )


def _letters_only(text: str) -> str:
    return _NON_LETTERS.sub(" ", text.lower()).strip()


def _find_terms(urls: pa.Array, vocabulary: UrlVocabulary) -> pa.Array:
    automaton = ahocorasick.Automaton()
    strict = set(vocabulary.strict)
    for term in [*vocabulary.soft, *vocabulary.strict]:
        automaton.add_word(_letters_only(term), (term, len(_letters_only(term))))
    automaton.make_automaton()

    rows = []
    for url in urls.cast(pa.large_binary()).to_numpy(zero_copy_only=False):
        text = f" {_letters_only(unquote(url))} "
        matches = automaton.iter(text) if len(automaton) else ()
        hits = [
            term
            for end, (term, length) in matches
            if text[end - length] == text[end + 1] == " "
        ]
        soft = sorted(set(hits) - strict)
        rows.append(
            (
                sorted(strict.intersection(hits)),
                soft,
                len(hits),
                sum(vocabulary.soft[term] for term in soft),
            )
        )
    terms_type = pa.list_(pa.string())
    fields = {
        "strict_terms": terms_type,
        "soft_terms": terms_type,
        "term_hits": pa.int64(),
        "soft_weight": pa.float64(),
    }
    return pa.array(rows, pa.struct(fields))

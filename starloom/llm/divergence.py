"""Quality rules based on text statistics and on divergence from per-language character and word distributions.

The first pass over the corpus fits a reference per language, shuffling only pre-aggregated counts. The second scores
each document against those references without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import checkpoint_text_scan, text_udf, with_struct_fields
from starloom.llm.words import (
    NON_NEWLINE,
    Words,
    rolling_hashes,
    mix64,
    slice_by_bytes,
    struct_array,
)
from starloom.operators.ordering import first_rows_per_group

# Characters are classified by their first UTF-8 byte. The first matching pattern takes precedence.
CHARACTER_CLASSES = {
    "space": rb"[\x20\x09-\x0D]",
    "symbol": rb"[#*$%&|<>]",
    "lower": rb"[a-z]",
    "upper": rb"[A-Z]",
    "digit": rb"[0-9]",
    "punctuation": rb"[.,;:'\"()-]",
    "emphasis": rb"[!?]",
    "control": rb"[\x00-\x1F\x7F]",
    "other_ascii": rb"[\x00-\x7F]",
    "typographic": rb"[\xC2\xE2]",
    "accented": rb"[\xC3-\xCD]",
    "other_alphabet": rb"[\xC0-\xE1]",
    "east_asian": rb"[\xE3-\xED]",
    "pictograph_or_private": rb"[\xEE-\xFF]",
}
_CLASSES = len(CHARACTER_CLASSES)
_SPACE, _SYMBOL = 0, 1
# UTF-8 continuation bytes map to an extra class that is excluded from the counts.
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, pattern in enumerate(CHARACTER_CLASSES.values())
            if re.match(pattern, bytes([value]))
        ),
        _CLASSES,
    )
    for value in range(256)
)
_SHARE_BINS = 2000
_REPEAT_WORDS = 3
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reference_lang string, char_distance double, word_distance double"""
_COUNTS_SCHEMA = "lang string, word string, class long, step long, n long"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances are base-2 Jensen-Shannon distances, from 0 to 1. Small samples are
    noisy, so the word distance is only checked for documents with at least ``min_words_for_word_test`` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.19
    max_word_distance: float = 0.36
    min_words_for_word_test: int = 100


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and over its common ``words`` plus a final "other" bin."""

    lang: str | None
    class_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


def fit_references(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    num_common_words: int = 24,
    min_documents: int = 5,
    max_languages: int = 1000,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` value, including null, from all its documents that pass the base rules.

    Character class frequencies are medians across documents, which makes them robust to outliers. Languages with fewer
    than ``min_documents`` are skipped. Raises ``ValueError`` if more than ``max_languages`` remain, because the
    references are sent to every task.
    """
    texts = docs.select(F.col("lang").cast("string"), "text")
    feature_counts = texts.mapInArrow(
        partial(_count_features_by_language, limits=limits), _COUNTS_SCHEMA
    )
    feature_counts = checkpoint_text_scan(
        feature_counts.groupBy("lang", "word", "class", "step").agg(
            F.sum("n").alias("n")
        )
    )

    medians = feature_counts.filter("class IS NOT NULL").groupBy("lang", "class")
    medians = medians.agg(
        F.percentile("step", 0.5, F.col("n")).alias("step"),
        F.sum("n").alias("documents"),
    )
    languages = medians.filter(F.col("documents") >= min_documents).groupBy("lang")
    languages = languages.agg(
        F.sort_array(F.collect_list(F.struct("class", "step")))["step"].alias("steps")
    )
    totals = (
        feature_counts.filter("word IS NOT NULL")
        .groupBy("lang")
        .agg(F.sum("n").alias("total"))
    )
    ranked = first_rows_per_group(
        feature_counts.filter("word != ''"),
        ["lang"],
        [F.desc("n"), "word"],
        num_common_words,
        "place",
    )
    top_words = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top")
    )

    # Wrap the join key in a struct to make the joins null-safe.
    languages, totals, top_words = (
        df.withColumn("lang", F.struct("lang")) for df in (languages, totals, top_words)
    )
    rows = (
        languages.join(totals, "lang")
        .join(top_words, "lang", "left")
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    references = []
    for (lang,), median_bins, total, top in rows:
        words = [entry.word for entry in top or []]
        counts = [entry.n for entry in top or []]
        word_shares = _normalize_counts([*counts, total - sum(counts)])
        references.append(
            LanguageReference(
                lang, _normalize_counts(median_bins), tuple(words), word_shares
            )
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics to every row of ``docs``, replacing columns with the same names.

    * ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and of code points in them;
    * ``n_symbols``: the number of ``#*$%&|<>`` characters;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by a repeated trigram;
    * ``base_failed``: whether the text has too few words or too many repeated words;
    * ``kept``: whether the text passes both the base rules and the distance thresholds;
    * ``reference_lang``, ``char_distance`` and ``word_distance``: the nearest reference (the first on a tie) and the
      distances to it. The row's own ``lang`` is ignored, so it may be wrong or null.

    Null and blank texts have zero words and null distances, and fail. Without references, only the base rules apply.
    """
    quality_udf = text_udf(
        partial(_evaluate_texts, references=tuple(references), limits=limits),
        _METRICS_SCHEMA,
    )
    return with_struct_fields(docs, quality_udf("text"))


def jensen_shannon_distance(
    counts: np.ndarray, reference: Sequence[float]
) -> np.ndarray:
    """Normalize each row of ``counts`` and return its Jensen-Shannon distance to the ``reference`` distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    reference = np.asarray(reference)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _normalize_counts(counts: Sequence[float]) -> tuple[float, ...]:
    return tuple(count / max(sum(counts), 1) for count in counts)


class _TextMetrics:
    """Metrics for a batch of texts, used for both reference fitting and quality evaluation."""

    def __init__(self, texts: pa.Array, limits: QualityThresholds) -> None:
        self.words = words = Words(texts)
        self.codes, vocabulary = words.encoded()
        self.vocabulary = pc.ascii_lower(
            pc.ascii_trim(vocabulary.view(pa.large_string()), string.punctuation)
        )

        flat_indices = np.repeat(
            np.arange(len(texts)) * (_CLASSES + 1), np.diff(words.byte_offsets)
        )
        flat_indices += np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
        self.classes = np.bincount(
            flat_indices, minlength=len(texts) * (_CLASSES + 1)
        ).reshape(-1, _CLASSES + 1)[:, :-1]

        self.repeat_words = self._repeated_words()
        is_repetitive = (
            100 * self.repeat_words > limits.max_repeat_percent * words.counts
        )
        self.failed = (words.counts < limits.min_words) | is_repetitive

    def _repeated_words(self) -> np.ndarray:
        starts = self.words.windows(_REPEAT_WORDS)
        doc_word_hashes = mix64(
            (self.words.owners << 32 | self.codes).view(np.uint64) + 1
        )
        ngram_hashes = rolling_hashes(doc_word_hashes, _REPEAT_WORDS)[starts]
        _, ngram_ids, ngram_counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        is_repeated = np.zeros(len(self.codes), bool)
        is_repeated[
            starts[ngram_counts[ngram_ids] > 1][:, None] + np.arange(_REPEAT_WORDS)
        ] = True
        return self.words.per_text(is_repeated)

    def word_counts(self, common_words: Sequence[str]) -> np.ndarray:
        """Count each of ``common_words`` per text, with a final column for all other words."""
        word_bins = (
            pc.index_in(self.vocabulary, pa.array(common_words, pa.large_string()))
            .fill_null(len(common_words))
            .to_numpy()
        )
        num_bins = len(common_words) + 1
        flat_indices = self.words.owners * num_bins + word_bins[self.codes]
        return np.bincount(flat_indices, minlength=len(self.failed) * num_bins).reshape(
            -1, num_bins
        )


def _count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    lines = Words(texts, NON_NEWLINE)
    non_blank = np.flatnonzero(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    first_occurrences = np.unique(
        (lines.owners << 32 | lines.encoded()[0])[non_blank], return_index=True
    )[1]
    return lines.per_text(non_blank) - lines.per_text(non_blank[first_occurrences])


def _evaluate_texts(
    texts: pa.Array, references: Sequence[LanguageReference], limits: QualityThresholds
) -> pa.Array:
    metrics = _TextMetrics(texts, limits)
    n_words = metrics.words.counts
    langs = np.full(len(texts), None)
    best_distances = np.full((2, len(texts)), np.inf)
    for reference in references:
        char_distance = jensen_shannon_distance(metrics.classes, reference.class_shares)
        word_distance = jensen_shannon_distance(
            metrics.word_counts(reference.words), reference.word_shares
        )
        is_closer = (char_distance + word_distance < best_distances.sum(axis=0)) & (
            n_words > 0
        )
        langs[is_closer], best_distances = reference.lang, np.where(
            is_closer, [char_distance, word_distance], best_distances
        )

    is_unscored = np.isinf(best_distances[0])
    words_diverge = (best_distances[1] > limits.max_word_distance) & (
        n_words >= limits.min_words_for_word_test
    )
    diverges = (
        (best_distances[0] > limits.max_char_distance) | words_diverge
    ) & ~is_unscored
    return struct_array(
        n_words=n_words,
        word_chars=metrics.classes.sum(axis=1) - metrics.classes[:, _SPACE],
        n_symbols=metrics.classes[:, _SYMBOL],
        n_dup_lines=_count_duplicate_lines(texts, metrics.words),
        n_repeat_words=metrics.repeat_words,
        base_failed=metrics.failed,
        kept=~metrics.failed & ~diverges,
        reference_lang=pa.array(langs, pa.string()),
        char_distance=pa.array(best_distances[0], mask=is_unscored),
        word_distance=pa.array(best_distances[1], mask=is_unscored),
    )


def _count_features_by_language(
    batches: Iterator[pa.RecordBatch], limits: QualityThresholds
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate, per language, word counts and document counts by character class and frequency bin."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.is_in(batch["lang"], pa.repeat(lang, 1)))
            counts = pa.concat_tables(
                [
                    _count_text_features(texts[chunk], limits)
                    for chunk in slice_by_bytes(texts)
                ]
            )
            totals = counts.group_by(
                ["word", "class", "step"], use_threads=False
            ).aggregate([("n", "sum")])
            lang_totals = totals.add_column(0, "lang", pa.repeat(lang, len(totals)))
            yield from lang_totals.rename_columns({"n_sum": "n"}).to_batches()


def _count_text_features(texts: pa.Array, limits: QualityThresholds) -> pa.Table:
    metrics = _TextMetrics(texts, limits)
    word_counts = np.bincount(
        metrics.codes[~metrics.failed[metrics.words.owners]],
        minlength=len(metrics.vocabulary),
    )
    class_counts = metrics.classes[~metrics.failed]
    bins = (
        class_counts
        * _SHARE_BINS
        // np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    )
    word_table = pa.table(
        {"word": metrics.vocabulary.cast(pa.string()), "n": word_counts}
    ).filter(word_counts > 0)
    class_bins = {
        "class": np.indices(bins.shape)[1].ravel(),
        "step": bins.ravel(),
        "n": np.ones(bins.size, np.int64),
    }
    return pa.concat_tables(
        [word_table, pa.table(class_bins)], promote_options="default"
    )

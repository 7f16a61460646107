"""Deduplicate passages across documents using paragraph-level MinHash banding, keeping the earliest occurrence.

Two kinds of passage are banded:

* Paragraphs: each sufficiently long line gets enough bands to reach the target recall. Candidate pairs are verified
  by exact Jaccard similarity and clustered into connected components.
* Sliding windows: every window of ``min_words`` words is checked too, to catch passages pasted into the middle of a
  line. Windows must match exactly, so a single band gives full recall. Adjacent windows share their minimum hashes,
  so one band key covers a run of about a dozen. Colliding runs are compared whole, and only differing runs with the
  same key are compared window by window.

The corpus is scanned three times. The first pass keeps only keys. The second extracts shingles and windows where
different content collides, from the first document containing that content. The third removes the duplicates. Words
and passages are compared by 64-bit hashes. To handle skew, very common passages are partially aggregated within each
task before counting, and split up in joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import (
    ROW_KEY,
    select_with_row_key,
    checkpoint,
    checkpoint_text_scan,
    text_udf,
    join_on_row_key,
    with_struct_fields,
)
from starloom.llm.minhash import (
    TILE_SIDE,
    band_keys,
    cluster_sets,
    sliding_band_keys,
    tune_bands,
)
from starloom.llm.words import (
    Words,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    mix64,
    struct_array,
)
from starloom.operators.conform import union_by_name

_SKETCH = """paragraphs array<struct<first_word: long, end_word: long, digest: long, bands: array<long>>>,
    runs array<struct<first_word: long, end_word: long, digest: long, band: long>>"""
_MATCH_FEATURES = """sets array<struct<digest: long, shingles: array<long>>>,
    windows array<struct<digest: long, first_word: long>>"""
_SPANS = "array<struct<first_word: long, end_word: long>>"


@dataclass(frozen=True)
class RepeatConfig:
    """Duplicate detection settings. ``recall`` is the collision probability at the ``similarity`` threshold."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must lie between 1 and min_words")


def remove_repeated_passages(
    docs: DataFrame, config: RepeatConfig = RepeatConfig(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a smaller id. All rows are returned.

    Adds or replaces ``removed_spans`` (zero-based, end-exclusive word ranges in the original text), ``removed_words``
    and ``repeats_doc_id`` (an earlier document containing one of the removed passages). Words are split on ASCII
    whitespace and compared after ASCII lowercasing. A removed span is replaced by a newline if it was adjacent to one,
    and by a space otherwise.

    Texts without duplicates, including null, empty and short ones, are unchanged; fully duplicated texts become empty.
    Duplicates within a text or between rows with the same id are kept. Null ids are treated as one id that sorts last.
    """
    texts = select_with_row_key(docs, "text")
    sketch_fn = partial(
        _sketch, config, tune_bands(config.similarity, config.recall, config.max_hashes)
    )
    sketches = checkpoint_text_scan(
        with_struct_fields(texts, text_udf(sketch_fn, _SKETCH)("text")).drop("text")
    )
    paragraphs = sketches.select(*ROW_KEY, F.inline("paragraphs"))
    bucket_members = _colliding_paragraphs(paragraphs)
    runs = checkpoint(
        _filter_shared_keys(sketches.select(*ROW_KEY, F.inline("runs")), "band").drop(
            "first_rank"
        )
    )

    candidates = texts.join(
        _candidate_keys(runs, paragraphs, bucket_members), list(ROW_KEY)
    )
    features_udf = text_udf(partial(_extract_match_features, config), _MATCH_FEATURES)
    features = checkpoint(
        with_struct_fields(candidates, features_udf("text", "wanted")).select(
            *ROW_KEY, "sets", "windows"
        )
    )

    shingle_sets = checkpoint(
        features.select(F.inline("sets")).dropDuplicates(["digest"])
    )
    clusters = cluster_sets(
        bucket_members, shingle_sets, config.similarity, tile_side
    ).withColumnRenamed("high", "digest")
    clustered = (
        paragraphs.drop("bands")
        .join(clusters, "digest", "left")
        .withColumn("digest", F.coalesce("low", "digest"))
    )
    windows = features.select(*ROW_KEY, F.inline("windows"))
    windows = windows.withColumn("end_word", F.col("first_word") + config.min_words)
    return _remove_spans(
        docs,
        _later_occurrences(
            union_by_name(
                [checkpoint(clustered.drop("low")), runs.drop("band"), windows]
            )
        ),
    )


def _colliding_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Return the distinct members of buckets with differing paragraphs, with a pseudo-random pivot per bucket."""
    entries = paragraphs.select("digest", F.explode("bands").alias("band"))
    salted_digest = F.expr("digest ^ band")
    buckets = entries.groupBy("band").agg(
        F.min(salted_digest).alias("least"), F.max(salted_digest).alias("most")
    )
    pivots = checkpoint(
        buckets.filter("least < most").selectExpr("band", "least ^ band AS pivot")
    )
    return checkpoint(entries.join(pivots, "band").distinct())


def _candidate_keys(
    runs: DataFrame, paragraphs: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    """Collect the run bands and paragraph digests that collide with different content, by their earliest document."""
    first_runs = checkpoint(
        runs.groupBy("band", "digest").agg(F.min("rank").alias("rank"))
    )
    colliding_runs = checkpoint(
        _filter_shared_keys(first_runs, "band").select("digest", "rank")
    )
    bands = runs.join(colliding_runs, ["digest", "rank"]).select(
        *ROW_KEY, F.col("band").alias("key")
    )
    first_docs = paragraphs.groupBy("digest").agg(
        F.min(F.struct(*ROW_KEY)).alias("holder")
    )
    digests = first_docs.join(bucket_members, "digest", "left_semi").select(
        "holder.*", F.col("digest").alias("key")
    )
    return checkpoint(
        bands.unionByName(digests)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("key").alias("wanted"))
    )


def _later_occurrences(passages: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` for passages whose digest appears in an earlier document."""
    duplicates = _filter_shared_keys(passages, "digest").filter("rank > first_rank")
    spans = F.collect_set(F.struct("first_word", "end_word")).alias("spans")
    return checkpoint(
        duplicates.groupBy(*ROW_KEY).agg(
            spans, F.min("first_rank").alias("repeats_doc_id")
        )
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs under multiple document ids, adding the key's lowest rank as ``first_rank``."""
    rank_bounds = df.groupBy(key).agg(
        F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank")
    )
    return df.join(
        checkpoint(rank_bounds.filter("first_rank < last_rank").drop("last_rank")), key
    )


def _remove_spans(docs: DataFrame, removals: DataFrame) -> DataFrame:
    affected_text = F.when(F.isnotnull("spans"), F.col("row.text"))
    cleaned = text_udf(
        _remove_spans_from_batch, f"text string, spans {_SPANS}, words long"
    )(affected_text, "spans")
    fields = F.struct(
        F.coalesce(cleaned["text"], "row.text").alias("text"),
        cleaned["spans"].alias("removed_spans"),
        cleaned["words"].alias("removed_words"),
        "repeats_doc_id",
    )
    return join_on_row_key(docs, removals, fields)


class _Paragraphs:
    """Paragraphs and sliding windows of a batch of texts, with their hashes."""

    def __init__(self, texts: pa.Array, config: RepeatConfig) -> None:
        self.words = words = Words(texts, lower=True)
        word_hashes = words.hashes()
        shingles = mix64(rolling_hashes(word_hashes, config.shingle_words))

        line_breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        boundaries = np.union1d(
            words.offsets, np.searchsorted(words.starts, line_breaks)
        )
        is_long = np.diff(boundaries) >= config.min_words
        self.firsts = boundaries[:-1][is_long]
        self.ends = boundaries[1:][is_long]
        self.sizes = self.ends - self.firsts - config.shingle_words + 1
        self.shingles = shingles[concat_ranges(self.firsts, self.sizes)]
        self.digests = np.add.reduceat(
            self.shingles, lengths_to_offsets(self.sizes)[:-1]
        ).view(np.int64)

        self.windows = words.windows(config.min_words)
        self.window_digests = mix64(
            rolling_hashes(word_hashes, config.min_words)[self.windows]
        ).view(np.int64)
        self.window_bands = sliding_band_keys(
            shingles, config.min_words - config.shingle_words + 1
        )[self.windows]

    def within_text(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.words.offsets[self.words.owners[positions]]


def _sketch(
    config: RepeatConfig, banding: tuple[int, int], texts: pa.Array
) -> pa.Array:
    parsed = _Paragraphs(texts, config)
    keys = band_keys(parsed.shingles, parsed.sizes, *banding)
    first_words = parsed.within_text(parsed.firsts)
    paragraphs = struct_array(
        first_word=first_words,
        end_word=first_words + parsed.ends - parsed.firsts,
        digest=parsed.digests,
        bands=list_array(keys.ravel(), np.full(len(keys), keys.shape[1])),
    )
    is_run_start = (parsed.within_text(parsed.windows) == 0) | (
        parsed.window_bands != np.roll(parsed.window_bands, 1)
    )
    run_offsets = np.flatnonzero(is_run_start)
    run_starts = parsed.within_text(parsed.windows[run_offsets])
    runs = struct_array(
        first_word=run_starts,
        end_word=run_starts
        + np.diff(run_offsets, append=len(is_run_start))
        + config.min_words
        - 1,
        digest=np.add.reduceat(parsed.window_digests, run_offsets),
        band=parsed.window_bands[run_offsets],
    )
    return struct_array(
        paragraphs=list_array(paragraphs, parsed.words.per_text(parsed.firsts)),
        runs=list_array(runs, parsed.words.per_text(parsed.windows[run_offsets])),
    )


def _extract_match_features(
    config: RepeatConfig, texts: pa.Array, wanted: pa.Array
) -> pa.Array:
    parsed = _Paragraphs(texts, config)
    keys = wanted.flatten().to_numpy()
    selected = np.flatnonzero(np.isin(parsed.digests, keys))
    offsets = lengths_to_offsets(parsed.sizes)
    shingles = [
        np.unique(parsed.shingles[offsets[i] : offsets[i + 1]]).view(np.int64)
        for i in selected
    ]
    shingle_sets = struct_array(
        digest=parsed.digests[selected],
        shingles=pa.array(shingles, pa.list_(pa.int64())),
    )

    is_candidate = np.isin(parsed.window_bands, keys)
    window_starts = parsed.windows[is_candidate]
    windows = struct_array(
        digest=parsed.window_digests[is_candidate],
        first_word=parsed.within_text(window_starts),
    )
    return struct_array(
        sets=list_array(shingle_sets, parsed.words.per_text(parsed.firsts[selected])),
        windows=list_array(windows, parsed.words.per_text(window_starts)),
    )


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove possibly overlapping word spans, returning each cleaned text, its merged spans and removed word count."""
    words = Words(texts)
    cleaned = [None] * len(texts)
    merged = [[] for _ in range(len(texts))]
    n_removed = np.zeros(len(texts), np.int64)
    for i in np.flatnonzero(words.counts):
        starts, ends = (
            np.sort(bounds.to_numpy()) for bounds in spans[i].values.flatten()
        )
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        cleaned[i] = _remove_word_ranges(
            words, i, starts + words.offsets[i], ends + words.offsets[i]
        )
        merged[i], n_removed[i] = (
            list(zip(starts.tolist(), ends.tolist())),
            (ends - starts).sum(),
        )
    span_lists = pa.array(
        merged, pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()}))
    )
    return struct_array(
        text=pa.array(cleaned, pa.binary()).view(pa.string()),
        spans=span_lists,
        words=n_removed,
    )


def _remove_word_ranges(
    words: Words, text_index: int, span_starts: np.ndarray, span_ends: np.ndarray
) -> bytes:
    starts = [words.byte_offsets[text_index], *words.ends[span_ends - 1]]
    stops = [*words.starts[span_starts], words.byte_offsets[text_index + 1]]
    pending, *segments = (words.data[start:stop] for start, stop in zip(starts, stops))
    parts = []
    for segment in segments:
        before, after = pending.rstrip(), segment.lstrip()
        whitespace = pending[len(before) :] + segment[: len(segment) - len(after)]
        parts += (
            [before, b"\n" if b"\n" in whitespace else b" "]
            if before and after
            else [before]
        )
        pending = after
    return b"".join([*parts, pending])

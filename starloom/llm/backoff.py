"""Stupid-backoff language-model scores (Brants et al., "Large Language Models in Machine Translation", 2007).

The model is never collected on a single node. For each n-gram length, the job runs a partitioned hash join:

1. explode each chunk of documents into n-grams, pre-aggregate their counts within the chunk, and shuffle by hash;
2. sum the counts in each hash bucket to build its partition of the count table, and join it back to the n-grams;
3. shuffle the corpus counts back to their chunks, back off where they are zero, and sum the log scores per document.

The n-grams for each (chunk, bucket) pair are shuffled as arrays in a single row, which is much cheaper than one row per
n-gram. There are as many buckets as chunks, so a bucket holds about as many n-grams as a chunk. To limit skew, a chunk
emits each distinct n-gram once, and buckets are salted so that a task reads from at most about ``fan_in`` chunks.
N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import as_column
from starloom.llm.frames import checkpoint
from starloom.llm.words import (
    ALPHANUMERIC,
    Words,
    list_array,
    rolling_hashes,
    mix64,
    slice_by_bytes,
)

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 4 << 20
FAN_IN = 1 << 20

_EXPLODED = "chunk long, bucket long, ngrams array<long>, counts array<int>"
_SUMMED = "chunk long, bucket long, ngrams array<long>, counts array<long>"
_JOINED = "chunk long, bucket long, counts array<long>"
_SCORES = "doc_id long, n_words long, log_score double, perplexity double, matched array<long>"


def backoff_scores(
    docs: DataFrame,
    train_filter: Column | str | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score each row using n-gram counts from all *other* rows, optionally only those matching ``train_filter``.

    A word's score is count(n-gram) / count(context) for the longest observed n-gram of at most ``order`` words ending
    at that word, multiplied by ``backoff`` for each longer unseen n-gram. Unigrams use their relative frequency, and
    out-of-vocabulary words get a count of 1. Leave-one-out counts prevent a row from inflating its own score.
    Words are runs of letters and digits with A-Z lowercased, and n-grams never cross document boundaries.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of base-10 logarithms), ``perplexity`` and ``matched`` (word
    counts by match length: out-of-vocabulary, unigram, bigram, etc.). Text that is null or has no words gets a
    ``log_score`` of 0 and null perplexity. Duplicate rows count as separate rows, null ids are preserved, and other
    columns are ignored. ``chunk_bytes`` and ``fan_in`` affect the execution plan but not the result.
    """
    if order < 1 or fan_in < 2 or not 0 < backoff <= 1:
        raise ValueError(
            "order must be positive, fan_in at least 2, and backoff must lie in (0, 1]"
        )
    is_training = (
        F.lit(True)
        if train_filter is None
        else F.coalesce(as_column(train_filter), F.lit(False))
    )
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", is_training.alias("trains")
    )
    chunks = rows.mapInArrow(
        partial(_make_chunks, chunk_bytes=chunk_bytes), "rows binary, words long"
    )
    chunks = checkpoint(chunks.withColumn("chunk", F.monotonically_increasing_id()))
    num_buckets, corpus_words = chunks.agg(F.count("*"), F.sum("words")).first()

    def count_ngrams(length: int) -> DataFrame:
        exploded = chunks.mapInArrow(
            partial(_explode_ngrams, length=length, buckets=num_buckets), _EXPLODED
        )
        return _join_counts(exploded, num_buckets, fan_in).withColumn(
            "length", F.lit(length)
        )

    def score_group(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_chunk(
            _read_chunk(chunk["rows"][0]), counts, order, backoff, corpus_words
        )

    joined = reduce(DataFrame.union, map(count_ngrams, range(order, 0, -1)))
    return (
        chunks.groupBy("chunk")
        .cogroup(joined.groupBy("chunk"))
        .applyInArrow(score_group, _SCORES)
    )


def _join_counts(exploded: DataFrame, num_chunks: int, fan_in: int) -> DataFrame:
    """Return the corpus-wide counts for each row of n-grams.

    A bucket with a frequent n-gram receives a row from every chunk. If that exceeds ``fan_in``, buckets are salted and
    each salted partition is pre-aggregated and joined as a single chunk. The totals are then joined back to its rows.
    """
    num_salts = math.ceil(num_chunks / fan_in)
    if num_salts <= 1:
        return checkpoint(
            exploded.groupBy("bucket").applyInArrow(_count_and_join, _JOINED)
        )
    salted = exploded.withColumn(
        "salt", F.pmod(F.xxhash64("chunk"), num_salts)
    ).groupBy("bucket", "salt")
    totals = _join_counts(
        salted.applyInArrow(_sum_salted_partition, _SUMMED), num_salts, fan_in
    )
    return checkpoint(
        salted.cogroup(totals.groupBy("bucket", "chunk")).applyInArrow(
            _join_totals, _JOINED
        )
    )


def _make_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Serialize consecutive rows into one compressed row per chunk. Checkpointed chunks are stable in later steps."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for rows in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], chunk_bytes)
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        word_count = Words(
            rows["text"].filter(rows["trains"]), ALPHANUMERIC
        ).counts.sum()
        yield pa.record_batch(
            {"rows": [sink.getvalue().to_pybytes()], "words": [word_count]}
        )


def _read_chunk(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


class _Ngrams:
    """N-gram extractor for a chunk. Must be deterministic so that joined counts align with the emitted n-grams."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.words = Words(rows["text"], ALPHANUMERIC, lower=True)
        self.trains = rows["trains"].to_numpy(zero_copy_only=False)
        self._hashes = self.words.hashes()

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, plus each occurrence's starting word index and inverse index."""
        starts = self.words.windows(length)
        distinct, inverse = np.unique(
            mix64(rolling_hashes(self._hashes, length)[starts]), return_inverse=True
        )
        return distinct, starts, inverse


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk_id, payload in (
        row for batch in batches for row in zip(batch["chunk"], batch["rows"])
    ):
        ngrams = _Ngrams(_read_chunk(payload))
        distinct, starts, inverse = ngrams.of_length(length)
        counts = np.bincount(
            inverse[ngrams.trains[ngrams.words.owners[starts]]], minlength=len(distinct)
        )
        # Buckets are hash ranges, so the counts are returned in sorted order and need no join keys.
        bucket_ids, sizes = np.unique(
            (distinct >> 32) * np.uint64(buckets) >> 32, return_counts=True
        )
        yield pa.record_batch(
            {
                "chunk": pa.repeat(chunk_id, len(bucket_ids)),
                "bucket": bucket_ids.view(np.int64),
                "ngrams": list_array(distinct.view(np.int64), sizes),
                "counts": list_array(counts.astype(np.int32), sizes),
            }
        )


def _count_and_join(bucket: pa.Table) -> pa.Table:
    inverse = (
        pc.list_flatten(bucket["ngrams"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    return _with_counts(bucket, _sum_ngram_counts(bucket, inverse)[inverse])


def _sum_salted_partition(part: pa.Table) -> pa.Table:
    distinct, inverse = np.unique(
        pc.list_flatten(part["ngrams"]).to_numpy(), return_inverse=True
    )
    sums = {"ngrams": [distinct], "counts": [_sum_ngram_counts(part, inverse)]}
    return pa.table({"chunk": part["salt"][:1], "bucket": part["bucket"][:1], **sums})


def _join_totals(part: pa.Table, totals: pa.Table) -> pa.Table:
    _, inverse = np.unique(
        pc.list_flatten(part["ngrams"]).to_numpy(), return_inverse=True
    )
    return _with_counts(part, pc.list_flatten(totals["counts"]).to_numpy()[inverse])


def _sum_ngram_counts(rows: pa.Table, inverse: np.ndarray) -> np.ndarray:
    """Sum the counts per distinct n-gram. ``inverse`` maps each n-gram in ``rows`` to its distinct n-gram index."""
    return np.bincount(inverse, pc.list_flatten(rows["counts"]).to_numpy()).astype(
        np.int64
    )


def _with_counts(rows: pa.Table, counts: np.ndarray) -> pa.Table:
    counts_per_row = list_array(counts, pc.list_value_length(rows["ngrams"]).to_numpy())
    return rows.select(["chunk", "bucket"]).append_column("counts", counts_per_row)


def _score_chunk(
    rows: pa.RecordBatch,
    joined: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
) -> pa.Table:
    ngrams = _Ngrams(rows)
    joined = joined.sort_by("bucket")
    words = ngrams.words
    context_counts = np.maximum(corpus_words - words.counts * ngrams.trains, 1)[
        words.owners
    ]
    rel_freqs = 1 / context_counts
    match_lengths = np.zeros(len(context_counts), np.int64)
    for length in range(1, order + 1):
        counts = _leave_one_out_counts(
            ngrams, length, joined.filter(pc.field("length") == length)["counts"]
        )
        is_known = counts > 0
        rel_freqs[is_known], match_lengths[is_known] = (
            counts[is_known] / context_counts[is_known],
            length,
        )
        context_counts = np.roll(counts, 1)

    max_lengths = np.minimum(
        np.arange(len(rel_freqs)) - words.offsets[words.owners] + 1, order
    )
    word_scores = np.log10(rel_freqs) + (
        max_lengths - np.maximum(match_lengths, 1)
    ) * math.log10(backoff)
    log_scores = np.bincount(words.owners, word_scores, len(rows)).astype(np.float64)
    match_counts = np.bincount(
        words.owners * (order + 1) + match_lengths, minlength=len(rows) * (order + 1)
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "log_score": log_scores,
            "perplexity": pa.array(
                10 ** (-log_scores / np.maximum(words.counts, 1)),
                mask=words.counts == 0,
            ),
            "matched": list_array(match_counts, np.full(len(rows), order + 1)),
        }
    )


def _leave_one_out_counts(
    ngrams: _Ngrams, length: int, corpus_counts: pa.ChunkedArray
) -> np.ndarray:
    """Count how often the n-gram ending at each word occurs in other rows; 0 if too few words precede it."""
    _, starts, inverse = ngrams.of_length(length)
    row_indices = ngrams.words.owners[starts]
    _, own_inverse, own_counts = np.unique(
        row_indices << 32 | inverse, return_inverse=True, return_counts=True
    )
    counts = np.zeros(len(ngrams.words.owners), np.int64)
    total_counts = pc.list_flatten(corpus_counts).to_numpy()[inverse]
    counts[starts + length - 1] = (
        total_counts - own_counts[own_inverse] * ngrams.trains[row_indices]
    )
    return counts

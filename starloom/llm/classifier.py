"""A text classifier on averaged subword embeddings (Joulin et al., "Bag of Tricks for Efficient Text Classification").

Words, word bigrams and each word's character n-grams are hashed into a shared embedding table. A document's embeddings
are averaged, and a softmax layer maps the mean to class probabilities. A single task trains on a bounded sample using
stochastic gradient descent. The fixed-size model is then broadcast to score full texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import ROW_KEY, select_with_row_key, checkpoint, text_udf
from starloom.llm.words import (
    Words,
    hash_values,
    list_array,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    mix64,
)
from starloom.operators.ordering import first_rows_per_group


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. The sample is bounded by both ``max_rows`` and ``max_bytes``."""

    classes: int = 2
    bucket_bits: int = 18
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (3, 4, 5)
    epochs: int = 5
    learning_rate: float = 0.1
    max_rows: int = 6000
    max_bytes: int = 24 << 20
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """``embeddings`` has a row per hash bucket. ``output`` has a column per class, and the bias as its last row."""

    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train a classifier on document text only. ``labels`` has a ``doc_id`` and a zero-based ``label``.

    Rows are sampled by a hash of the id, so the model does not depend on partitioning. Labels that are null, out of
    range or have no matching document are ignored. An id with multiple labels uses the smallest, and duplicate rows
    count once. With no training examples, the model predicts a uniform distribution.
    """
    sort_keys = [F.xxhash64("rank", F.lit(training.seed)), *ROW_KEY]
    sample = select_with_row_key(docs, "text").join(
        F.broadcast(_draw_sample(docs, labels, sort_keys, training)), list(ROW_KEY)
    )
    examples = first_rows_per_group(sample, ROW_KEY, ["label"], 1, "copy")
    sorted_examples = (
        examples.repartition(1).sortWithinPartitions(*sort_keys).select("text", "label")
    )
    fitted = sorted_examples.mapInArrow(
        partial(_fit, training=training), "embeddings binary, output binary"
    ).first()
    if fitted is None:
        return SubwordClassifier(training, *_run_sgd([], training))
    embeddings = np.frombuffer(fitted.embeddings, np.float32).reshape(
        -1, training.dimensions
    )
    output = np.frombuffer(fitted.output, np.float32).reshape(-1, training.classes)
    return SubwordClassifier(training, embeddings, output)


def classify(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add or replace the ``probabilities`` column of ``docs``, with one probability per class.

    Scores depend only on ``text``, so identical texts score the same. Null and blank texts use only the bias.
    """
    # The output layer is linear, so it can be applied once per bucket before averaging.
    weights = docs.sparkSession.sparkContext.broadcast(
        (model.output[:-1].T @ model.embeddings.T, model.output[-1])
    )
    predict = text_udf(
        partial(_predict, weights=weights, training=model.training), "array<double>"
    )
    return docs.withColumn("probabilities", predict("text"))


def _draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    sort_keys: Sequence[Column | str],
    training: TrainingConfig,
) -> DataFrame:
    """Return row keys and labels for the first labelled documents by ``sort_keys``, within the row and byte limits."""
    valid_labels = (
        labels.filter(F.col("label").between(0, training.classes - 1))
        .groupBy(F.col("doc_id").cast("long").alias("rank"))
        .agg(F.min("label").cast("long").alias("label"))
    )
    within_limit = F.col("bytes") <= training.max_bytes
    sizes = (
        select_with_row_key(
            docs, F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
        )
        .filter(within_limit)
        .distinct()
    )
    sample = (
        sizes.join(valid_labels, "rank").orderBy(*sort_keys).limit(training.max_rows)
    )
    return checkpoint(
        sample.withColumn(
            "bytes", F.sum("bytes").over(Window.orderBy(*sort_keys))
        ).filter(within_limit)
    )


class _Features:
    """Hashed features for a batch of texts. Character n-grams are extracted once per distinct word.

    ``of_words`` holds the word and subword bucket ids, and ``word_of`` maps each to its vocabulary index. ``of_pairs``
    holds the word bigram bucket ids, and ``text_of`` maps each to its text index.
    """

    def __init__(self, texts: pa.Array, training: TrainingConfig) -> None:
        self.words = Words(texts)
        self.codes, vocabulary = self.words.encoded()
        word_hashes = hash_values(vocabulary)
        starts = self.words.windows(2)

        # Spaces mark word boundaries, and adjacent words share one space.
        padded_text = " " + Words(vocabulary).spaced()[0].decode(errors="replace")
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        boundaries = np.flatnonzero(code_points == ord(" "))
        hashes = [word_hashes]
        word_ids = [np.arange(len(vocabulary))]
        for length in training.char_ngrams:
            counts = np.maximum(np.diff(boundaries) + 2 - length, 0)
            hashes.append(
                rolling_hashes(code_points, length)[
                    concat_ranges(boundaries[:-1], counts)
                ]
            )
            word_ids.append(parent_indices(counts))

        # All repeated-word bigrams share one embedding, so the repetition signal generalizes to unseen words.
        bigram_hashes = rolling_hashes(word_hashes[self.codes], 2)[starts] * (
            self.codes[starts] != self.codes[starts + 1]
        )

        shift = 64 - training.bucket_bits
        self.of_words = (mix64(np.concatenate(hashes)) >> shift).view(np.int64)
        self.word_of = np.concatenate(word_ids)
        self.of_pairs, self.text_of = (mix64(bigram_hashes) >> shift).view(
            np.int64
        ), self.words.owners[starts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over all feature occurrences in each text."""
        word_sums = np.bincount(self.word_of, values[self.of_words])
        num_texts = len(self.words.counts)
        text_sums = np.bincount(self.words.owners, word_sums[self.codes], num_texts)
        return text_sums + np.bincount(self.text_of, values[self.of_pairs], num_texts)

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets across all texts and their relative frequencies."""
        counts = np.concatenate(
            [np.bincount(self.codes)[self.word_of], np.ones(len(self.of_pairs))]
        )
        buckets, inverse = np.unique(
            np.concatenate([self.of_words, self.of_pairs]), return_inverse=True
        )
        return buckets.astype(np.int32), (
            np.bincount(inverse, counts) / max(counts.sum(), 1)
        ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    examples = [
        (*_Features(batch["text"].slice(row_index, 1), training).bag(), label)
        for batch in batches
        for row_index, label in enumerate(batch["label"].to_pylist())
    ]
    embeddings, output = _run_sgd(examples, training)
    yield pa.record_batch(
        {"embeddings": [embeddings.tobytes()], "output": [output.tobytes()]}
    )


def _run_sgd(
    examples: Sequence[tuple], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by SGD on (buckets, frequencies, label) examples, decaying the learning rate to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions + 1, training.classes)
    ).astype(np.float32)
    output[-1] = 0
    example_order = [
        index
        for _ in range(training.epochs)
        for index in rng.permutation(len(examples))
    ]
    for step, index in enumerate(example_order):
        buckets, rel_freqs, label = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = np.append(rel_freqs @ vectors, np.float32(1))
        error = _softmax(hidden @ output)
        error[label] -= 1
        error *= training.learning_rate * (1 - step / len(example_order))
        # Scale the update so the document's mean embedding moves by one step, regardless of its feature count.
        embeddings[buckets] = vectors - np.outer(
            rel_freqs / (rel_freqs @ rel_freqs or 1), output[:-1] @ error
        )
        output -= np.outer(hidden, error)
    return embeddings, output


def _predict(texts: pa.Array, weights: Broadcast, training: TrainingConfig) -> pa.Array:
    (bucket_logits, bias), features = weights.value, _Features(texts, training)
    counts = np.maximum(features.sums(np.ones(bucket_logits.shape[1], np.float32)), 1)
    logits = (
        np.column_stack([features.sums(values) / counts for values in bucket_logits])
        + bias
    )
    return list_array(_softmax(logits).ravel(), np.full(len(texts), len(bias)))

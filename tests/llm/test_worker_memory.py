"""Tests that Python worker memory does not grow with task count, distinct words seen or input split size."""

from __future__ import annotations

import os
import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import frames, tokens
from starloom.llm.packing import pack_best_fit
from starloom.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.texts import generate_text

MB = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")


@pytest.fixture
def batched_docs(spark):
    """Return 20 MB of documents in one partition, with each row's Arrow batch size in ``batch_bytes``."""
    batch_bytes_udf = F.arrow_udf(
        lambda texts: pa.repeat(texts.nbytes, len(texts)), "long"
    )
    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "id AS source", "rpad(id, 100000, 'x') AS text"
    )
    return docs_df.withColumn("batch_bytes", batch_bytes_udf("text"))


def test_tokenizer_is_loaded_once_per_worker(definition, monkeypatch):
    monkeypatch.setattr(tokens, "Tokenizer", tokenizer_spy := Mock(wraps=Tokenizer))
    cache = {}
    for task_id in range(3):
        Encoder(definition, cache).encode(pa.array([generate_text(task_id, 20)]))
    assert tokenizer_spy.from_str.call_count == 1


def test_new_words_are_cached_without_memory_growth(definition, monkeypatch):
    encoder = Encoder(definition, {})
    texts = pa.array([" ".join(map(str, range(30_000)))])
    encoder.encode(pa.array([generate_text("first", 20)]))
    tracemalloc.start()
    try:
        token_count = len(encoder.encode(texts)[0])
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < MB / 4
    monkeypatch.setattr(encoder, "_encode_piece", Mock(side_effect=AssertionError))
    assert len(encoder.encode(texts)[0]) == token_count


@pytest.mark.parametrize(
    "name, value",
    [
        ("_MEMO_PIECES", 40),
        ("_MEMO_BYTES", 700),
        ("hash_values", lambda values: np.zeros(len(values), np.uint64)),
    ],
)
def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    definition, monkeypatch, name, value
):
    monkeypatch.setattr(tokens, name, value)
    encoder = Encoder(definition, {})
    tokenizer = Tokenizer.from_str(definition)
    for text in [*(generate_text(seed, 30) for seed in range(4)), "", "w" * 100] * 2:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packing_limits_arrow_batch_size_for_long_texts(batched_docs):
    batch_sizes = [
        row.n_tokens
        for row in pack_best_fit(
            batched_docs, "batch_bytes", "doc_id", capacity=64 * MB
        ).collect()
    ]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 5 * MB


def test_checkpointed_scan_reads_full_texts_in_small_batches_and_restores_config(
    spark, batched_docs
):
    original_setting = spark.conf.get(BATCH_SETTING)
    max_batch_bytes, total_chars = (
        frames.checkpoint_text_scan(batched_docs)
        .agg(F.max("batch_bytes"), F.sum(F.length("text")))
        .first()
    )
    assert max_batch_bytes < 5 * MB and total_chars == 200 * 100_000
    assert spark.conf.get(BATCH_SETTING) == original_setting

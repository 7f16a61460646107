"""Tests for tokenization and round-tripping tokens through seekable shards."""

from __future__ import annotations

import io
import os
import zlib
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from starloom.llm import token_files
from starloom.llm.queries import stored_token_digests
from starloom.llm.seekable import ShardReader, ShardWriter
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    generate_edge_case_docs,
    generate_text,
    load_sample_texts,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "a",
    "The",
    "é",
    "東",
    "😀",
]
FRAGMENTS += ["'s", "'", "12", ".", ",", "_", "\r", "<", "|", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return Encoder(tokenizer_json, {}), Tokenizer.from_str(tokenizer_json)


def serialize_shard(documents: dict[int, list[int]]) -> bytearray:
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, id_bytes=4)
    for doc_id, token_ids in documents.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return bytearray(sink.getvalue())


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_shard_is_readable_by_standard_zstd_decompressor():
    shard = io.BytesIO(serialize_shard({7: [1, 70_000], 8: [3]}))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(shard, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == [1, 70_000, 3]


def test_corruption_is_detected_and_other_documents_stay_readable():
    shard = serialize_shard({7: [11, 22, 33], 8: [44]})
    # Simulate corruption: an altered token ID in the first frame, an altered document ID, and a truncated file.
    shard[shard.index(22)] ^= 1
    reader = ShardReader(pa.BufferReader(bytes(shard)))
    assert reader.read(1).tolist() == [44] and reader.starts.tolist() == [0, 3]
    with pytest.raises(ValueError, match="damaged"):
        reader.read(0)
    for corrupted in (
        shard.replace((7).to_bytes(8, "little"), bytes(8)),
        shard[:-1],
        b"",
    ):
        with pytest.raises(ValueError, match="damaged"):
            ShardReader(pa.BufferReader(bytes(corrupted)))


def test_stored_sample_tokens_match_reference_tokenizer(
    spark, tiny_dir, plain_ids, as_if_large
):
    expected, offset = [], 0
    for doc_id, text in sorted(load_sample_texts(tiny_dir).items()):
        token_ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows(stored_token_digests(spark, tiny_dir), expected)


def test_edge_case_docs_round_trip_and_support_lookup_by_id(
    spark, frame, tmp_path, plain_ids, as_if_large
):
    rows, output_dir = [
        *generate_edge_case_docs(),
        *((-n, generate_text(n, 5)) for n in range(40)),
    ], f"{tmp_path}/my tokens #1"
    write_token_files(
        frame(DOCS_SCHEMA, rows).selectExpr("*", "1 AS ids"), output_dir, end_id=70_000
    )
    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    assert len(list(Path(output_dir).glob("*.zst"))) > 1
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored],
        [(doc_id, [*plain_ids(text), 70_000]) for doc_id, text in rows],
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(len(row.ids) for row in stored[:-1])]
    ).tolist()

    requested_ids_df = frame("doc_id long", [(-7,), (-7,), (908,), (500,), (None,)])
    assert_rows(
        read_token_files(spark, output_dir, requested_ids_df),
        [row for row in stored if row.doc_id in (-7, 908)],
    )
    expected_binary_rows = [
        (row.doc_id, row.start, np.array(row.ids, "<u4").tobytes()) for row in stored
    ]
    assert_rows(
        read_token_files(spark, output_dir, as_bytes=True), expected_binary_rows
    )
    with pytest.raises(FileExistsError):
        write_token_files(frame(DOCS_SCHEMA, []), output_dir, end_id=0)


def test_failed_task_leaves_no_partial_shard_and_can_be_retried(
    tmp_path, monkeypatch, plain_ids
):
    # Use a local directory in place of the S3 bucket, and stub the task context and broadcast variable.
    filesystems = {"s3://bucket/tokens": (LocalFileSystem(), str(tmp_path))}
    monkeypatch.setattr(
        token_files, "FileSystem", SimpleNamespace(from_uri=filesystems.__getitem__)
    )
    monkeypatch.setattr(
        token_files.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    tokenizer_broadcast = SimpleNamespace(
        value=(
            Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8"),
            {},
        )
    )
    write_shard = partial(
        token_files._write_shard, "s3a://bucket/tokens", tokenizer_broadcast, 0
    )
    batches = [
        pa.record_batch({"doc_id": [n], "text": [generate_text(n, 9)]})
        for n in range(2)
    ]

    def fail_after_first_batch():
        yield batches[0]
        raise ConnectionResetError

    with pytest.raises(ConnectionResetError):
        list(write_shard(fail_after_first_batch()))
    assert not list(tmp_path.glob("*.zst"))
    assert list(write_shard(iter(batches))) == list(write_shard(iter(batches)))
    (shard_path,) = tmp_path.glob("*.zst")
    reader = ShardReader(pa.BufferReader(shard_path.read_bytes()))
    assert [reader.read(n).tolist() for n in range(2)] == [
        [*plain_ids(generate_text(n, 9)), 0] for n in range(2)
    ]


def test_empty_table_round_trips(spark, frame, tmp_path):
    write_token_files(frame(DOCS_SCHEMA, []), f"{tmp_path}/tokens", end_id=0)
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()

"""Store a tokenized corpus in seekable Zstandard shards with random access to individual documents.

Executors read and write shards directly, so the folder must be accessible to PyArrow on every executor (for example a
shared mount, HDFS or S3). Shards are renamed into place only once complete, task retries write identical bytes, and
readers rely on the manifest, which Spark commits last.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.seekable import ShardReader, ShardWriter
from starloom.llm.tokens import Encoder, broadcast_tokenizer
from starloom.llm.words import (
    binary_array,
    list_array,
    lengths_to_offsets,
    slice_by_bytes,
)
from starloom.operators.ordering import range_partition_and_sort
from starloom.operators.sizing import get_shuffle_partitions
from starloom.sources.files import list_names, qualify_path

MANIFEST = "manifest"

_SHARDS = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each text, append ``end_id``, and write the results to a new ``folder`` in ascending ``doc_id`` order.

    Each shuffle partition becomes one shard. Null texts are written as empty. Duplicate rows are kept, rows with the
    same id are ordered by text hash, and null ids sort last. Other columns are ignored, and an empty input produces a
    manifest with no shards.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is not a token id")
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    write_partition = partial(
        _write_shard,
        qualify_path(spark, folder),
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_texts = range_partition_and_sort(
        texts, [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    )
    sorted_texts.mapInArrow(write_partition, _SHARDS).write.parquet(
        f"{folder}/{MANIFEST}"
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_docs: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each stored document's ``doc_id``, token ``ids`` and ``start`` (its token offset within the corpus).

    If ``requested_docs``, a DataFrame with a ``doc_id`` column, is given, only those documents' Zstandard frames are
    read and decompressed. Null and unknown ids match nothing, and duplicate ids count once. Every frame read is
    validated against its checksum.

    ``ids`` is an array by default. With ``as_bytes`` it is a binary value of little-endian unsigned 32-bit integers,
    which Spark copies as one buffer rather than element by element.
    """
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/{MANIFEST}")
    shards = shards.withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    )
    if requested_docs is not None:
        shards = shards.join(_requested_ids_by_shard(shards, requested_docs), "shard")
    repartitioned = shards.repartition(get_shuffle_partitions(shards))
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return repartitioned.mapInArrow(
        partial(_read_shards, qualify_path(spark, folder), as_bytes), schema
    )


def _requested_ids_by_shard(shards: DataFrame, requested_docs: DataFrame) -> DataFrame:
    """Collect the requested ids within each shard's id range. The ranges (one row per shard) are sent to every task."""
    bounds = (
        shards.filter("first_doc_id IS NOT NULL")
        .select("shard", "first_doc_id", "last_doc_id")
        .toArrow()
    )
    shard_ids, first_ids, last_ids = (
        column.to_numpy() for column in bounds.sort_by("shard").columns
    )

    @F.arrow_udf("array<int>")
    def find_shards(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(0).to_numpy()
        shard_ranges = zip(
            np.searchsorted(last_ids, values, "left"),
            np.searchsorted(first_ids, values, "right"),
        )
        return pa.array(
            [shard_ids[start:end] for start, end in shard_ranges], pa.list_(pa.int32())
        )

    ids = (
        requested_docs.select(F.col("doc_id").cast("long"))
        .dropna()
        .withColumn("shard", F.explode(find_shards("doc_id")))
    )
    return ids.groupBy("shard").agg(F.collect_set("doc_id").alias("wanted"))


def _resolve_shard_path(folder: str, shard: int) -> tuple[FileSystem, str, str]:
    # PyArrow only supports s3://, so normalize Hadoop's s3a:// and s3n:// schemes.
    file_system, path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", folder), safe=":/@")
    )
    return file_system, path, f"{path}/tokens-{shard:07d}.zst"


def _write_shard(
    folder: str, tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = Encoder(*tokenizer.value)
    file_system, parent_dir, path = _resolve_shard_path(folder, shard)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    last_id = None
    n_docs = 0
    n_tokens = 0
    with file_system.open_output_stream(temp_path) as sink:
        writer = ShardWriter(
            sink,
            id_bytes=2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4,
        )
        for chunk in itertools.chain([first_chunk], chunks):
            ids, offsets = encoder.encode(chunk["text"])
            for doc_id, start, end in zip(
                chunk["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                writer.add(doc_id, np.append(ids[start:end], end_id))
                last_id = last_id if doc_id is None else doc_id
            n_docs, n_tokens = n_docs + len(chunk), n_tokens + len(ids) + len(chunk)
        writer.finish()
    file_system.move(temp_path, path)
    first_id = first_chunk["doc_id"][0].as_py()
    summary = {
        "first_doc_id": first_id,
        "last_doc_id": last_id,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    columns = {name: pa.array([value], pa.int64()) for name, value in summary.items()}
    yield pa.record_batch({"shard": pa.array([shard], pa.int32()), **columns})


def _read_shards(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        file_system, _, path = _resolve_shard_path(folder, shard["shard"])
        with file_system.open_input_file(path) as source:
            reader = ShardReader(source)
            doc_indices = np.arange(len(reader.doc_ids))
            if "wanted" in shard:
                doc_indices = np.flatnonzero(
                    pc.is_in(reader.doc_ids, pa.array(shard["wanted"], pa.int64()))
                )
            batch_offsets = np.unique(
                reader.starts[doc_indices] // _IDS_PER_BATCH, return_index=True
            )[1]
            for batch_indices in np.split(doc_indices, batch_offsets)[1:]:
                ids = _id_column([reader.read(i) for i in batch_indices], as_bytes)
                starts = shard["start"] + reader.starts[batch_indices]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids.take(batch_indices),
                        "start": starts,
                        "ids": ids,
                    }
                )


def _id_column(token_arrays: list[np.ndarray], as_bytes: bool) -> pa.Array:
    ids = np.concatenate(token_arrays).astype("<i4")
    lengths = np.array([len(tokens) for tokens in token_arrays])
    if as_bytes:
        return binary_array(ids, lengths_to_offsets(lengths * ids.itemsize)).cast(
            pa.binary()
        )
    return list_array(ids, lengths)

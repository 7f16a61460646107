"""Materialize best-fit packs as token ids, so that a training job reads one row per sequence.

Packing shuffles only lengths. Here the token ids are shuffled twice: to join them to their placements, and to group them
by pack. Identical texts are deduplicated within each task first, and no aggregation collects more than one pack.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.packing import CAPACITY, text_cluster
from starloom.llm.tokens import Encoder, broadcast_tokenizer
from starloom.llm.words import list_array, parent_indices, concat_ranges, slice_by_bytes
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import first_rows_per_group

_PIECES = "cluster string, token_start long, ids array<int>"
_PIECE_KEY = ("cluster", "token_start")
_MISMATCH_MESSAGE = (
    "The placements were made for other texts, another tokenizer or another capacity"
)


def fill_packs(
    docs: DataFrame,
    placements: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build one row per pack from the ``placements`` that ``pack_texts`` computed for ``docs``.

    Returns ``pack_id``, the unpadded token ``ids`` with ``end_id`` appended to each document, and the ordered
    ``segments`` (``pack_offset``, ``n_tokens``, ``doc_id``, ``token_start``), from which attention masks can be derived.

    Null or empty text yields only ``end_id``. Duplicate rows and null ids fill all of their placements, other columns
    are ignored, and empty ``placements`` yield no packs. The job fails if a placement has no matching piece in ``docs``.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(text_cluster().alias("cluster"), F.col("text").cast("string"))
    pieces = texts.mapInArrow(
        partial(
            _tokenize_and_split, tokenizer=tokenizer, end_id=end_id, capacity=capacity
        ),
        _PIECES,
    )
    unique_pieces = first_rows_per_group(
        pieces, _PIECE_KEY, [F.size("ids")], 1, "copy"
    ).drop("copy")
    segment = F.struct("pack_offset", "n_tokens", "doc_id", "token_start").alias(
        "segment"
    )
    joined = lookup_join(
        placements.select(*_PIECE_KEY, "pack_id", segment), unique_pieces, _PIECE_KEY
    )

    ids = F.when(F.size("ids") == F.col("segment.n_tokens"), F.col("ids")).otherwise(
        F.raise_error(_MISMATCH_MESSAGE)
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("segment", ids.alias("ids"))))
    packs = joined.groupBy("pack_id").agg(sorted_pieces.alias("pieces"))
    return packs.select(
        "pack_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.segment").alias("segments"),
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(*tokenizer.value)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        ids, offsets = encoder.encode(rows["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype(np.int32)
        lengths = np.diff(offsets) + 1
        n_pieces = -(-lengths // capacity)
        row_indices = parent_indices(n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        pieces = list_array(
            terminated_ids, np.minimum(lengths[row_indices] - starts, capacity)
        )
        yield pa.record_batch(
            {
                "cluster": rows["cluster"].take(row_indices),
                "token_start": starts,
                "ids": pieces,
            }
        )

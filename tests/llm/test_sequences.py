"""Test packed sequences against the token IDs from tokenizing each full text directly."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from starloom.llm.frames import checkpoint
from starloom.llm.packing import pack_texts
from starloom.llm.sequences import fill_packs
from starloom.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.texts import DOCS_SCHEMA, generate_edge_case_docs, generate_text

END_ID, CAPACITY = 50256, 512


def test_packs_contain_all_token_ids_of_edge_case_and_duplicate_rows(
    frame, as_if_large
):
    rows = [
        *generate_edge_case_docs(),
        *((n, generate_text(n, 7 * n)) for n in range(40)),
        *[(99, generate_text("copied", 20))] * 30,
    ]
    docs = frame(DOCS_SCHEMA, rows).selectExpr(
        "*", "doc_id % 9 AS source", "1 AS cluster", "2 AS ids"
    )
    packs = fill_packs(
        docs, checkpoint(pack_texts(docs, CAPACITY)), END_ID, CAPACITY
    ).collect()

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        )
        expected.update(
            (doc_id, start, token_ids[start : start + CAPACITY])
            for start in range(0, len(token_ids), CAPACITY)
        )
    assert expected == Counter(
        (doc_id, start, tuple(pack.ids[offset : offset + length]))
        for pack in packs
        for offset, length, doc_id, start in pack.segments
    )
    assert all(
        sum(segment.n_tokens for segment in pack.segments) == len(pack.ids) <= CAPACITY
        for pack in packs
    )


def test_mismatched_placements_raise_and_empty_input_returns_no_packs(frame):
    docs = frame(f"{DOCS_SCHEMA}, source string", [(1, generate_text(1, 20), "web")])
    placements = checkpoint(pack_texts(docs))
    with pytest.raises(Exception, match="made for other texts"):
        fill_packs(
            frame(DOCS_SCHEMA, [(1, generate_text(2, 20))]), placements, END_ID
        ).collect()
    assert fill_packs(docs.limit(0), placements.limit(0), END_ID).isEmpty()

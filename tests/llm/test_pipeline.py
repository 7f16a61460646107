"""Test the corpus pipeline on synthetic documents, with a case injected for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starloom.llm.frames import checkpoint
from tests.faults import FAULT_MESSAGE, with_failing_partition
from tests.llm.texts import generate_edge_case_docs, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_removes_its_injected_cases_and_preserves_clean_documents(
    spark, frame, tmp_path
):
    passage = generate_text("passage", 60)
    benchmark_item = generate_text("item", 30)
    clean_rows = [(n, generate_text(n, 200)) for n in range(10)] + [
        (10, f"{generate_text(10, 100)} {passage}")
    ]
    injected_rows = [
        (20, generate_text(20, 200).replace(" ", "### ")),
        (21, generate_text(1, 200)),
        (22, f"{generate_text(22, 90)} {passage} {generate_text(23, 90)}"),
        (23, passage),
        (24, f"{generate_text(24, 90)} {benchmark_item}"),
    ]
    rows = [
        (n, text, "en", None, None)
        for n, text in (*clean_rows, *injected_rows, *generate_edge_case_docs())
    ]
    docs = frame(DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "'mine' AS kept", "'mine' AS contaminated", "'mine' AS document"
    )
    frame(ITEMS_SCHEMA, [(1, benchmark_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    input_dtypes = docs.dtypes
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        remaining_ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs.filter("doc_id > 10").select("doc_id").collect()
            )
        )
    assert remaining_ids_by_stage == [
        [21, 22, 23, 24, 906, 908, 908, 908],
        [22, 23, 24, 906, 908, 908],
        [22, 24, 906, 908, 908],
        [22, 906, 908, 908],
    ]
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    deduplicated_text = f"{generate_text(22, 90)} {generate_text(23, 90)}"
    assert (rows_by_id[22].text, rows_by_id[22].n_chars) == (
        deduplicated_text,
        len(deduplicated_text),
    )
    assert all(
        rows_by_id[n] == (n, text, "en", None, None, "mine", "mine", "mine")
        for n, text in clean_rows
    )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == set(
        rows_by_id
    ) and None in rows_by_id


def test_empty_corpus_returns_no_packs(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(ITEMS_SCHEMA, []).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_job_resumes_after_completed_stages_and_writes_sequences(
    spark, frame, tmp_path, monkeypatch
):
    rows = [
        (n, generate_text(n, 200 if n else 3), "en", f"site{n % 3}", None)
        for n in range(8)
    ]
    frame(DOCUMENTS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    (quality_name, quality_stage), (packing_name, packing_stage) = (
        corpus_pipeline.STAGES[0],
        corpus_pipeline.STAGES[-1],
    )
    argv = [str(tmp_path), f"{tmp_path}/out", "--end-id", "50256"]

    def failing_stage(spark, docs, sf_dir):
        return with_failing_partition(docs)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(quality_name, quality_stage), (packing_name, failing_stage)],
    )
    with pytest.raises(Exception, match=FAULT_MESSAGE):
        corpus_pipeline.main(argv)
    assert not (tmp_path / "out" / packing_name).exists()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(quality_name, failing_stage), (packing_name, packing_stage)],
    )
    corpus_pipeline.main(argv)
    packs = spark.read.parquet(f"{tmp_path}/out/sequences").collect()
    assert sorted(segment.doc_id for row in packs for segment in row.segments) == list(
        range(1, 8)
    )
    assert sum(row.ids.count(50256) for row in packs) == 7

"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage reads the previous stage's output. All stages except the last preserve the document schema.
When run as a job, an interrupted run resumes after its last completed stage::

    spark-submit corpus_pipeline.py /data/corpus /data/out --end-id 50256
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import flag_contamination
from starloom.llm.divergence import fit_references, evaluate_quality
from starloom.llm.packing import pack_texts
from starloom.llm.queries import read_table
from starloom.llm.sequences import fill_packs
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.substrings import remove_repeated_passages
from starloom.session import build_session
from starloom.sources import files
from starloom.workspace import cleanup_materialized_on_exit, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return (
        evaluate_quality(_nest_document(docs), fit_references(docs))
        .filter("kept")
        .select("document.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that become empty."""
    is_cut = F.col("removed_words") > 0
    remaining = remove_repeated_passages(_nest_document(docs, without="text")).filter(
        ~is_cut | (F.col("text") != "")
    )
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_cut, F.length("text")).otherwise(
            F.col("document.n_chars")
        ),
    }
    return remaining.select(
        *(
            updates.get(name, F.col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    flagged = flag_contamination(
        _nest_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a training sequence, returning one row per document segment."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    return run_stages(spark, sf_dir, new_scratch_path(spark, "corpus"))[-1]


def run_stages(spark: SparkSession, sf_dir: str, out_dir: str) -> list[DataFrame]:
    """Run the stages and return their outputs, each stored under its stage name in ``out_dir``.

    Stages whose output already exists are skipped, so use a new ``out_dir`` for different input documents.
    """
    results = [read_table(spark, sf_dir, "documents")]
    for name, stage in STAGES:
        results.append(
            _load_or_build_table(
                spark, out_dir, name, partial(stage, spark, results[-1], sf_dir)
            )
        )
    return results[1:]


def write_training_sequences(
    spark: SparkSession, sf_dir: str, out_dir: str, end_id: int
) -> DataFrame:
    """Call ``run_stages``, fill the packs with token ids, and write them to ``sequences`` in ``out_dir``."""
    *_, docs, placements = run_stages(spark, sf_dir, out_dir)
    return _load_or_build_table(
        spark, out_dir, "sequences", partial(fill_packs, docs, placements, end_id)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="the folder for each stage's result and the sequences"
    )
    parser.add_argument(
        "--end-id",
        type=int,
        required=True,
        help="the token id that closes each document",
    )
    args = parser.parse_args(argv)
    write_training_sequences(build_session(), args.data_dir, args.out_dir, args.end_id)


def _load_or_build_table(
    spark: SparkSession, out_dir: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load table ``name``, building it if missing. Writes are staged so a partial table is never visible."""
    table_path = f"{out_dir}/{name}"
    if not files.exists(spark, table_path):
        staging = files.StagingFolder(spark, out_dir)
        try:
            with cleanup_materialized_on_exit():
                build().write.parquet(staging.path)
            files.move(spark, staging.path, table_path)
        finally:
            staging.discard()
    return spark.read.parquet(table_path)


def _nest_document(docs: DataFrame, without: str | None = None) -> DataFrame:
    """Select the id and text, and nest the row in a ``document`` struct so operators cannot overwrite its columns."""
    document = F.struct("*").dropFields(without) if without else F.struct("*")
    return docs.select("doc_id", "text", document.alias("document"))


if __name__ == "__main__":
    main()

"""Queries that run each corpus operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.backoff import backoff_scores
from starloom.llm.classifier import classify, train_classifier
from starloom.llm.decontamination import flag_contamination
from starloom.llm.divergence import fit_references, evaluate_quality
from starloom.llm.licenses import scan_licenses, sorted_labels
from starloom.llm.packing import pack_texts
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.substrings import remove_repeated_passages
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.urls import ALLOW, BLOCK, UrlRule, evaluate_urls
from starloom.workspace import new_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MIN_QUALITY_SCORE = 0.3
END_OF_DOCUMENT_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_texts(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter verdict for each page's URL, with the matching rule or terms."""
    verdicts = evaluate_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, with the matched item and its coverage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = flag_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "coverage", "item_id", "tiles")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the ids from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    score = F.col("probabilities")[1]
    return classify(docs, train_classifier(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model of the corpus."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of its ``LICENSE_PHRASES`` matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, LICENSE_PHRASES).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(sorted_labels("phrases.label"), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, token count and checksum."""
    shard_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), shard_dir, END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, shard_dir, as_bytes=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the nearest corpus language, and quality filter verdict."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )

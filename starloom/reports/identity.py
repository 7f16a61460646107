"""Customer identity resolution: clustering, golden records and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.missing import NOT_APPLICABLE, UNKNOWN
from starloom.functions.text import email_key, is_blank, phone_key, normalize_text
from starloom.operators.components import cluster_by_keys
from starloom.operators.similarity import edit_distance_join
from starloom.plans.star import StarSchema
from starloom.quality.rule_sets import clean_tables
from starloom.sources.raw import RawZone

SURVIVORSHIP_COLUMNS = (
    "company_name",
    "contact_first_name",
    "contact_last_name",
    "city",
    "country",
    "phone",
    "email",
)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster both sources' current customers under master records by transitive phone and email matches."""
    return _clusters(StarSchema(spark, RawZone(spark, data_dir).current).customers())


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per customer cluster from the most frequent valid value of each column.

    Ties resolve to the value that sorts first. Blanks and placeholders are ignored, so a column with no other values
    is null. Phones and emails are compared and returned in normalized form.
    """
    customers = StarSchema(
        spark, clean_tables(RawZone(spark, data_dir).current)
    ).customers()
    clusters = _clusters(customers)
    value_counts = (
        _normalize_contact_keys(customers)
        .join(clusters, "customer_id")
        .unpivot(
            ["master_id", "cluster_size"],
            list(SURVIVORSHIP_COLUMNS),
            "column_name",
            "value",
        )
        .groupBy("master_id", "cluster_size", "column_name", "value")
        .count()
    )
    is_valid = ~is_blank("value") & ~F.col("value").isin(NOT_APPLICABLE, UNKNOWN)

    def get_most_frequent_value(name: str) -> Column:
        sort_key = F.when(
            (F.col("column_name") == name) & is_valid,
            F.struct(-F.col("count"), "value"),
        )
        return F.min(sort_key)["value"].alias(name)

    return value_counts.groupBy("master_id", "cluster_size").agg(
        *map(get_most_frequent_value, SURVIVORSHIP_COLUMNS)
    )


def customer_fuzzy_matches(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Match music and food customer names within edit distance ``max_edits``, blocking on country and postal code."""
    raw = RawZone(spark, data_dir)
    blocking_keys = ["country", "postal_code"]

    def read_normalized_customers(
        table: str, id_column: str, name: Column
    ) -> DataFrame:
        normalized_keys = (normalize_text(key).alias(key) for key in blocking_keys)
        return raw.current(table).select(
            F.col("customer_id").alias(id_column),
            normalize_text(name).alias("name"),
            *normalized_keys,
        )

    music = read_normalized_customers(
        "music_customers",
        "music_customer_id",
        F.concat("first_name", F.lit(" "), "last_name"),
    )
    food = read_normalized_customers(
        "food_customers", "food_customer_id", F.col("contact_name")
    )
    matches = edit_distance_join(music, food, blocking_keys, "name", max_edits)
    return matches.select("music_customer_id", "food_customer_id", "distance")


def _normalize_contact_keys(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {"phone": phone_key("phone"), "email": email_key("email")}
    )


def _clusters(customers: DataFrame) -> DataFrame:
    return cluster_by_keys(
        _normalize_contact_keys(customers), "customer_id", ["phone", "email"]
    )

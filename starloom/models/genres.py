"""Impute missing track genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.sizing import repartition_if_small
from starloom.sources.raw import RawZone
from starloom.workspace import materialize

_TEST_EVERY = 5
_SMOOTHING = 2.0
_EVERY_ROW = ""


def track_genre_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every track from its album, composers, title words, price and length.

    Tracks without a known genre are ``unlabelled``. Labelled tracks whose id is a multiple of five are held out as the
    ``test`` split for evaluation, and the rest form the ``train`` split.
    """
    raw = RawZone(spark, data_dir)
    genres = raw.table("genre").select(
        F.col("lookup_id").alias("genre_id"), F.lit(True).alias("known")
    )
    is_test = F.col("track_id") % _TEST_EVERY == 0
    split = (
        F.when(F.isnull("known"), "unlabelled").when(is_test, "test").otherwise("train")
    )
    tracks = lookup_join(
        repartition_if_small(raw.table("music_tracks")), genres, "genre_id"
    ).withColumn("split", split)
    label = F.when(F.col("split") == "train", F.col("genre_id"))
    examples = tracks.select(
        "track_id", label.alias("label"), _track_tokens().alias("tokens")
    )
    predictions = naive_bayes(examples, "track_id")
    return tracks.join(predictions, "track_id", "left").selectExpr(
        "track_id", "split", "label AS predicted_genre_id"
    )


def naive_bayes(df: DataFrame, key: str) -> DataFrame:
    """Train on the labelled rows and predict the most likely ``label`` for every row from its ``tokens`` array.

    The model is a sparse table of observed (token, label) pairs, joined to the input. MLlib would hold a dense matrix
    in memory, and tokens such as album ids grow with the catalogue. The result is empty if no rows are labelled.
    """
    occurrences = materialize(
        df.select(
            key,
            "label",
            F.explode(F.array_union("tokens", F.array(F.lit(_EVERY_ROW)))).alias(
                "token"
            ),
        )
    )
    pair_counts = materialize(
        occurrences.filter(F.isnotnull("label")).groupBy("token", "label").count()
    )
    # The sentinel token added to every row encodes the prior, so rows with no other known token still get a prediction.
    is_prior = F.col("token") == _EVERY_ROW
    label_counts = pair_counts.filter(is_prior)
    priors = label_counts.select(
        "label",
        (F.col("count") / label_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    weight = F.when(is_prior, F.log("prior")).otherwise(
        F.log1p(F.col("count") / (_SMOOTHING * F.col("prior")))
    )
    weights = materialize(
        lookup_join(pair_counts, priors, "label").select(
            "token", "label", weight.alias("weight")
        )
    )
    return (
        lookup_join(occurrences.drop("label"), weights, "token", "inner")
        .groupBy(key, "label")
        .agg(F.round(F.sum("weight"), 9).alias("score"))
        .groupBy(key)
        .agg(F.max_by("label", F.struct("score", "label")).alias("label"))
    )


def _track_tokens() -> Column:
    def add_prefix(tag: str, values: Column) -> Column:
        return F.coalesce(
            F.transform(
                F.array_compact(values), lambda value: F.concat(F.lit(tag), value)
            ),
            F.array(),
        )

    def to_string_array(value: Column) -> Column:
        return F.array(value.cast("string"))

    return F.concat(
        add_prefix("album ", to_string_array(F.col("album_id"))),
        add_prefix(
            "composer ",
            F.regexp_extract_all(F.lower("composer"), F.lit(r"[^,\s][^,]*"), 0),
        ),
        add_prefix(
            "word ", F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{N}]+"), 0)
        ),
        add_prefix("price ", to_string_array(F.col("unit_price"))),
        add_prefix("length ", to_string_array(F.floor(F.log2("milliseconds") * 4))),
    )

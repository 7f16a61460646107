"""Tests that evaluate models against held-out outcomes and simple baselines, and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.models import expected_sql
from starloom.models.anomalies import order_anomaly_scores, with_anomaly_score
from starloom.models.forecast import daily_order_forecast
from starloom.models.genres import track_genre_imputation
from starloom.models.recommendations import recommend, track_recommendations
from starloom.models.repeat_orders import predict_repeat_orders
from starloom.models.segments import customer_segments, with_segment
from starloom.sources.raw import RawZone
from tests.comparing import assert_rows, run_sql, to_tuples

CUTOFF = date(2024, 7, 1)


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segments_have_low_inertia_and_are_deterministic(spark, small_dir):
    result_df = customer_segments(spark, small_dir)
    customers_pdf = result_df.toPandas()
    feature_cols = ["recency_days", "invoice_count", "spend"]
    points = np.log1p(customers_pdf[feature_cols].to_numpy(float))
    segments = customers_pdf.segment.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = squared_distances(points, segments)
    assert (
        set(segments) == set(range(5))
        and (distances.argmin(axis=1) == segments).mean() >= 0.95
    )

    best_inertia = np.inf
    for seed in range(20):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(50):
            labels = squared_distances(points, labels).argmin(axis=1)
        best_inertia = min(
            best_inertia, squared_distances(points, labels).min(axis=1).sum()
        )
    assert distances[np.arange(len(points)), segments].sum() <= 1.25 * best_inertia
    assert_rows(
        with_segment(
            result_df.drop("segment").repartition(7), "customer_id", feature_cols
        ),
        to_tuples(result_df.toArrow()),
    )


@pytest.mark.parametrize("count", [0, 1, 9])
def test_identical_customers_share_one_segment(frame, count):
    customers_df = frame("id int, spend double", [(n, 2.5) for n in range(count)])
    assert_rows(
        with_segment(customers_df, "id", ["spend"]), [(n, 2.5, 0) for n in range(count)]
    )


def area_under_curve(scores: np.ndarray, outcomes: np.ndarray) -> float:
    return (np.sign(scores[outcomes][:, None] - scores[~outcomes]).mean() + 1) / 2


def test_repeat_probabilities_beat_constant_baseline_and_ignore_future_orders(
    spark, medium_dir
):
    orders_df = RawZone(spark, medium_dir).table("food_orders")
    result_pdf = predict_repeat_orders(orders_df, CUTOFF).toPandas()
    outcomes = result_pdf.ordered_again.to_numpy(bool)
    probabilities = result_pdf.probability.to_numpy()
    assert (
        area_under_curve(probabilities, outcomes)
        >= area_under_curve(-result_pdf.recency_days.to_numpy(), outcomes) - 0.03
    )
    assert ((probabilities - outcomes) ** 2).mean() < outcomes.var()

    pre_cutoff_result_df = predict_repeat_orders(
        orders_df.where(f"order_date < '{CUTOFF}'").repartition(5), CUTOFF
    )
    assert dict(
        pre_cutoff_result_df.select("customer_id", "probability").collect()
    ) == dict(zip(result_pdf.customer_id, probabilities))


def test_repeat_probability_is_one_half_without_history(frame):
    orders_df = frame(
        "customer_id string, order_date timestamp_ntz",
        [("", datetime(2024, 6, 30, 23, 59)), (None, None)],
    )
    assert_rows(predict_repeat_orders(orders_df, CUTOFF), [("", 1, False, 0.5)])


def test_forecasts_beat_prior_year_mean(spark, medium_dir):
    result_pdf = daily_order_forecast(spark, medium_dir).toPandas()
    for source_id, (table, date_col) in enumerate(
        [("music_invoices", "invoice_date"), ("food_orders", "order_date")], start=1
    ):
        baseline_query = f"SELECT count(*) / 365 FROM {table} WHERE {date_col} >= '2023-10-02' AND {date_col} < '2024-10-01'"
        ((baseline,),), daily_pdf = (
            to_tuples(run_sql(baseline_query, medium_dir)),
            result_pdf[result_pdf.source_system_id == source_id],
        )
        mae = (daily_pdf.forecast_orders - daily_pdf.actual_orders).abs().mean()
        assert mae <= 0.75 * (baseline - daily_pdf.actual_orders).abs().mean()


def test_forecasts_ignore_future_orders_and_stay_bounded_after_spike(spark, raw_zone):
    def collect_forecasts(timestamps):
        data_dir = raw_zone(
            food_orders=[
                {"order_id": n, "order_date": timestamp}
                for n, timestamp in enumerate(timestamps)
            ]
        )
        return sorted(
            to_tuples(
                daily_order_forecast(spark, data_dir).drop("actual_orders").toArrow()
            )
        )

    history = [datetime(2024, 9, 30, 23, 59)] * 5000
    history_only_forecasts = collect_forecasts(history)
    assert history_only_forecasts == collect_forecasts(
        history + [datetime(2024, 10, 1), None] * 50
    )
    assert len(history_only_forecasts) == 184 and all(
        0 <= forecast <= 5000 for _, _, forecast in history_only_forecasts
    )


def test_forecasts_adapt_to_recent_level_shift(spark, raw_zone):
    days = [datetime(2024, 10, 1) + timedelta(days=n) for n in range(-13, 92)]
    timestamps = [datetime(2021, 5, 1), *days * 1000]
    data_dir = raw_zone(
        food_orders=[
            {"order_id": n, "order_date": timestamp}
            for n, timestamp in enumerate(timestamps)
        ]
    )
    result_pdf = (
        daily_order_forecast(spark, data_dir).where("source_system_id = 2").toPandas()
    )
    baseline = 13_000 / 365
    assert (result_pdf.forecast_orders - 1000).abs().mean() <= 0.05 * (1000 - baseline)


def test_genre_imputation_beats_majority_class_without_label_leakage(
    spark, small_dir, raw_zone
):
    tracks, lookups = (
        pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in ("music_tracks", "lookup_names")
    )
    genres = {track["track_id"]: track["genre_id"] for track in tracks}
    result = to_tuples(track_genre_imputation(spark, small_dir).toArrow())
    held_out = {
        track: predicted for track, split, predicted in result if split == "test"
    }
    ((_, majority_count),) = Counter(genres[track] for track in held_out).most_common(1)
    assert sum(
        genres[track] == predicted for track, predicted in held_out.items()
    ) - majority_count >= 0.2 * len(held_out)
    assert {predicted for _, _, predicted in result} <= {
        genres[track] for track, split, _ in result if split == "train"
    }

    relabelled_tracks = [
        track | {"genre_id": 3} if track["track_id"] in held_out else track
        for track in tracks
    ]
    assert_rows(
        track_genre_imputation(
            spark, raw_zone(music_tracks=relabelled_tracks, lookup_names=lookups)
        ),
        result,
    )


def test_genre_imputation_handles_missing_features_and_returns_null_without_labels(
    spark, raw_zone
):
    tracks = [{"track_id": 1, "genre_id": 8}, {"track_id": 2}]
    labelled_dir = raw_zone(
        music_tracks=tracks, lookup_names=[{"lookup_id": 8, "list_name": "genre"}]
    )
    assert_rows(
        track_genre_imputation(spark, labelled_dir),
        [(1, "train", 8), (2, "unlabelled", 8)],
    )
    assert_rows(
        track_genre_imputation(spark, raw_zone(music_tracks=tracks)),
        [(n, "unlabelled", None) for n in (1, 2)],
    )


def collect_validated_recommendations(spark, data_dir):
    """Assert recommendations are complete and valid; return recommended, owned and held-out tracks per customer."""
    owned = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, track, before_cutoff in to_tuples(
        run_sql(expected_sql.FIRST_PURCHASES, data_dir)
    ):
        (owned if before_cutoff else held_out)[customer].add(track)
    for customer, *recommendation in sorted(
        to_tuples(track_recommendations(spark, data_dir).toArrow())
    ):
        recommendations[customer].append(recommendation)
    sold_tracks = set().union(*owned.values())
    assert recommendations.keys() <= owned.keys()
    for customer, tracks in owned.items():
        ranks, recommended, scores = (
            [recommendation[n] for recommendation in recommendations[customer]]
            for n in range(3)
        )
        assert ranks == list(
            range(1, min(10, len(sold_tracks - tracks)) + 1)
        ) and scores == sorted(scores, reverse=True)
        assert (
            len(set(recommended)) == len(recommended)
            and set(recommended) <= sold_tracks - tracks
        )
    return (
        {
            customer: {track for _, track, _ in recommendations[customer]}
            for customer in owned
        },
        owned,
        held_out,
    )


@pytest.mark.parametrize("sample", ["small_dir", "medium_dir"])
def test_recommendations_beat_popularity_baseline(spark, request, sample):
    recommended, owned, held_out = collect_validated_recommendations(
        spark, request.getfixturevalue(sample)
    )
    buyer_counts = Counter(track for tracks in owned.values() for track in tracks)
    tracks_by_popularity = sorted(
        buyer_counts, key=lambda track: (-buyer_counts[track], track)
    )
    baseline_hits = sum(
        not held_out[c].isdisjoint(
            [track for track in tracks_by_popularity if track not in owned[c]][:10]
        )
        for c in owned
    )
    assert (
        sum(not held_out[c].isdisjoint(recommended[c]) for c in owned)
        >= 1.2 * baseline_hits
    )


def test_hit_rate_is_stable_with_30x_larger_catalogue(spark, small_dir):
    purchases_df = spark.createDataFrame(
        run_sql(expected_sql.FIRST_PURCHASES, small_dir)
    ).toDF("buyer", "track", "early")

    def compute_hits_per_copy(num_copies: int) -> float:
        replicated_df = purchases_df.selectExpr(
            f"explode(sequence(1, {num_copies})) AS n", "*"
        ).selectExpr(
            "buyer * 100 + n AS customer_id", "track * 100 + n AS track_id", "early"
        )
        hits_df = recommend(replicated_df.where("early")).join(
            replicated_df.where("NOT early"), ["customer_id", "track_id"]
        )
        return hits_df.select("customer_id").distinct().count() / num_copies

    assert compute_hits_per_copy(30) >= 0.9 * compute_hits_per_copy(1)


def test_recommends_remaining_tracks_when_fewer_than_ten_are_unowned(
    spark, awkward_dir
):
    recommended, _, _ = collect_validated_recommendations(spark, awkward_dir)
    assert min(map(len, recommended.values())) < 10


def test_anomaly_scores_use_per_customer_baseline(spark, raw_zone):
    rng = random.Random(7)
    orders = []
    order_lines = []
    for order_id in range(200):
        customer_id = "wholesaler" if order_id % 2 else "corner shop"
        # Order 0's quantity would be normal for the wholesaler; order 1 has 100x the usual price.
        quantity = (
            rng.randint(200, 300)
            if order_id % 2 or order_id == 0
            else rng.randint(2, 4)
        )
        price = 500.0 if order_id == 1 else 5.0
        ordered_at = datetime(2024, 1, 1, 9) + timedelta(
            days=order_id, minutes=rng.randrange(300)
        )
        orders.append(
            {"order_id": order_id, "customer_id": customer_id, "order_date": ordered_at}
        )
        order_lines.append(
            {
                "line_id": order_id,
                "order_id": order_id,
                "product_id": 1,
                "quantity": quantity,
                "unit_price": price,
            }
        )
    products = [
        {"product_id": 1, "unit_price": 5.0, "extract_date": date(2024, 12, 31)}
    ]
    data_dir = raw_zone(
        food_orders=orders, food_order_details=order_lines, food_products=products
    )
    anomalies_df = order_anomaly_scores(spark, data_dir).where("anomaly_score > 2")
    assert_rows(
        anomalies_df.select("order_id", "main_trait"), [(0, "quantity"), (1, "price")]
    )


def test_anomaly_scores_flag_unusual_time_of_day(spark, raw_zone):
    rng = random.Random(9)
    midnight = datetime(2024, 1, 1)
    hours = [21, 9, *(rng.uniform(2.5, 3.5) for _ in range(200))]
    orders = [
        {
            "order_id": n,
            "customer_id": "bakery",
            "order_date": midnight + timedelta(weeks=n, hours=hour),
        }
        for n, hour in enumerate(hours)
    ]
    order_lines = [{"line_id": n, "order_id": n} for n in range(len(hours))]
    scores_df = order_anomaly_scores(
        spark, raw_zone(food_orders=orders, food_order_details=order_lines)
    )
    anomalies_df = scores_df.where("anomaly_score > 2").select("order_id", "main_trait")
    assert_rows(anomalies_df, [(0, "time_of_day"), (1, "time_of_day")])


def test_anomaly_scores_flag_multivariate_outlier_with_each_feature_in_range(frame):
    rng = random.Random(8)
    inliers = [
        (n, "owner", value, value + rng.gauss(0, 0.05))
        for n, value in enumerate(rng.gauss(0, 1) for _ in range(300))
    ]
    scores_df = with_anomaly_score(
        frame(
            "id int, owner string, a double, b double",
            [*inliers, (-1, "owner", 0.7, -0.7)],
        ),
        "owner",
        "ab",
    )
    assert_rows(scores_df.where("anomaly_score > 4").select("id"), [(-1,)])

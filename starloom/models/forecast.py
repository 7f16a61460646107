"""Forecast daily order counts from trend, day of week and annual seasonality."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import to_day, in_date_range
from starloom.plans import orders
from starloom.plans.star import build_date_dimension
from starloom.sources.catalog import SYSTEMS, YEAR_END
from starloom.sources.raw import RawZone
from starloom.workspace import register_module_by_value

register_module_by_value(__name__)

_DAYS_PER_YEAR = 365.25
_SEASONAL_HARMONICS = 3
_HALF_LIFE_YEARS = 2
_NEWTON_STEPS = 40
# Huber threshold in robust standard deviations. The influence of larger residuals is capped at this value.
_HUBER_DEVIATIONS = 3
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
_RECENT_DAYS = 14
_NEW_LEVEL_FACTOR = 5


def daily_order_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2021, 1, 1),
    forecast_start: date = date(2024, 10, 1),
    forecast_end: date = YEAR_END,
) -> DataFrame:
    """Return forecast and actual daily order counts per source from ``forecast_start`` to ``forecast_end``.

    Each source's model is fitted on the days before ``forecast_start``. Spark first aggregates the orders to one count
    per source and day, so each model receives a few thousand rows at most.
    """
    join_keys = ["source_system_id", "full_date"]
    daily_counts = (
        orders.read_all_headers(RawZone(spark, data_dir).current)
        .where(in_date_range("order_date", history_start, forecast_end))
        .groupBy("source_system_id", to_day("order_date").alias("full_date"))
        .agg(F.count("*").alias("actual_orders"))
    )
    source_id = F.explode(F.lit([system.id for system in SYSTEMS])).alias(
        "source_system_id"
    )
    date_spine = build_date_dimension(spark, history_start, forecast_end).select(
        source_id, "full_date"
    )
    series = date_spine.join(daily_counts, join_keys, "left").fillna(0)

    def forecast_source(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("full_date")
        offsets = np.array([(day - forecast_start).days for day in pdf["full_date"]])
        is_past = offsets < 0
        forecast = _expected_counts(
            offsets[is_past],
            pdf["actual_orders"].to_numpy(float)[is_past],
            offsets[~is_past],
        )
        return pdf[~is_past].assign(forecast_orders=forecast)

    schema = "source_system_id int, full_date date, actual_orders bigint, forecast_orders double"
    return series.groupBy("source_system_id").applyInPandas(forecast_source, schema)


def _expected_counts(
    past_days: np.ndarray, counts: np.ndarray, future_days: np.ndarray
) -> np.ndarray:
    """Predict counts for ``future_days`` with a recency-weighted, ridge-penalised Poisson regression.

    Only the days since the last level shift are fitted. Huber loss prevents a single bulk import from being mistaken
    for seasonality or a trend.
    """
    level_start = _current_level_start(counts)
    past_days = past_days[level_start:]
    counts = counts[level_start:]
    if not counts.any():
        return np.zeros(len(future_days))
    design = _design_matrix(past_days, len(counts))
    baseline = np.median(counts) or np.mean(counts > 0)
    recency_weights = 0.5 ** (-past_days / _DAYS_PER_YEAR / _HALF_LIFE_YEARS)
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = baseline * np.exp(design @ coefficients)
        residuals = np.abs(counts - fitted) / np.sqrt(fitted + 1)
        huber_threshold = _HUBER_DEVIATIONS * max(
            np.median(residuals) / _NORMAL_MAD, 1.0
        )
        weights = (
            recency_weights * huber_threshold / np.maximum(residuals, huber_threshold)
        )
        hessian = (design.T * weights * fitted) @ design + np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, design.T @ (weights * (counts - fitted)) - coefficients
        )
        coefficients += step / max(1.0, np.abs(design @ step).max())
    return baseline * np.exp(_design_matrix(future_days, len(counts)) @ coefficients)


def _current_level_start(counts: np.ndarray) -> int:
    """Return the index of the first day with volume comparable to the current level, as a source may launch late."""
    if not len(counts):
        return 0
    current_level = np.median(counts[-_RECENT_DAYS:])
    forward_medians = np.array(
        [np.median(counts[day : day + _RECENT_DAYS]) for day in range(len(counts))]
    )
    is_similar = np.abs(
        np.log1p([counts, forward_medians]) - np.log1p(current_level)
    ) < np.log(_NEW_LEVEL_FACTOR)
    return int(is_similar.all(axis=0).argmax())


def _design_matrix(days: np.ndarray, history_days: int) -> np.ndarray:
    """Build the intercept, day-of-week, trend and Fourier seasonality terms.

    Trend and seasonality are included only with over a year of history, as they are indistinguishable with less.
    """
    years = days / _DAYS_PER_YEAR
    angles = 2 * np.pi * np.outer(years, np.arange(1, _SEASONAL_HARMONICS + 1))
    trend_and_seasonality = (
        [years, np.sin(angles), np.cos(angles)] if history_days > _DAYS_PER_YEAR else []
    )
    return np.column_stack(
        [np.ones(len(days)), np.eye(7)[days % 7], *trend_and_seasonality]
    )

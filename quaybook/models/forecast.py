"""Shipment volume forecasts per country-level trade lane."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import calendar_day, days_between, timestamp_lit
from quaybook.functions.money import zero_if_null
from quaybook.functions.shipping import trade_lane_columns, not_cancelled
from quaybook.operators.joins import all_not_null
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

WEEKS_PER_YEAR = 52
WEEKS_PER_QUARTER = 13

# Number of Fourier harmonics used to model yearly seasonality.
SEASONAL_HARMONICS = 2

# Half-lives, in weeks, of the exponential decay weights for lane shares and for the trend and seasonality fit.
SHARE_HALF_LIFE = 39
SHAPE_HALF_LIFE = 2 * WEEKS_PER_YEAR

# Ridge penalty, in shipments. Shrinks trend and seasonality toward zero to avoid overfitting a short history.
SHRINKAGE = 50


def _trend_seasonality_features(weeks: np.ndarray) -> np.ndarray:
    """Build the design matrix: a trend term that flattens in the distant past, plus seasonal Fourier terms."""
    angles = (
        2
        * np.pi
        * np.outer(weeks / WEEKS_PER_YEAR, np.arange(1, SEASONAL_HARMONICS + 1))
    )
    return np.column_stack(
        [2.0 ** (weeks / SHAPE_HALF_LIFE), np.sin(angles), np.cos(angles)]
    )


def forecast_network_volume(weeks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Forecast total shipments across all lanes for weeks 0 to 12 from the non-zero weekly counts before week 0.

    A weighted regression over the full history fits multiplicative trend and seasonality. The level is the ratio of
    the exponentially smoothed counts to the equally smoothed fitted curve, treating weeks without shipments as 0.
    """
    weights = counts * 2.0 ** (weeks / SHAPE_HALF_LIFE)
    if not weights.sum():
        return np.zeros(WEEKS_PER_QUARTER)
    features = _trend_seasonality_features(weeks) - np.average(
        _trend_seasonality_features(weeks), axis=0, weights=weights
    )
    weighted_features = features.T * weights
    coefficients = np.linalg.solve(
        weighted_features @ features + SHRINKAGE * np.eye(features.shape[1]),
        weighted_features @ np.log(counts),
    )
    past_weeks = np.arange(weeks.min() - 10 * WEEKS_PER_YEAR, 0)
    decay = 1 - 1 / WEEKS_PER_QUARTER
    level = (counts @ decay**-weeks) / (
        np.exp(_trend_seasonality_features(past_weeks) @ coefficients)
        @ decay**-past_weeks
    )
    return level * np.exp(
        _trend_seasonality_features(np.arange(WEEKS_PER_QUARTER)) @ coefficients
    )


def lane_volume_forecast(
    spark: SparkSession, source: Source, first_week: date | str = "2024-09-30"
) -> DataFrame:
    """Return forecast and actual weekly shipments per lane for the 13 weeks starting on ``first_week``, a Monday.

    Individual lanes are too noisy to estimate seasonality, so the forecast is top-down: the network total is forecast
    and then allocated to lanes by their recent share of volume.
    """
    start_date = calendar_day(timestamp_lit(first_week))
    weekly_counts = materialize(
        open_tables(spark, source)
        .shipments.filter(
            not_cancelled()
            & all_not_null("js_rl_nkorigin", "js_rl_nkdestination", "js_e_dep")
        )
        .groupBy(
            *alias_columns(
                **trade_lane_columns(),
                week=F.floor(days_between(start_date, "js_e_dep") / 7).cast("int"),
            )
        )
        .count()
    )
    history = weekly_counts.filter(F.col("week") < 0)
    lane_weight = F.sum(F.col("count") * F.pow(2.0, F.col("week") / SHARE_HALF_LIFE))
    # Safe to collect: one row per calendar week, regardless of shipment volume.
    weeks, counts = (
        np.array(sorted(history.groupBy("week").sum("count").collect()), float)
        .reshape(-1, 2)
        .T
    )
    total_weight = float(counts @ 2.0 ** (weeks / SHARE_HALF_LIFE))
    network_forecast = forecast_network_volume(weeks, counts).tolist()
    return (
        history.groupBy(*trade_lane_columns())
        .agg((lane_weight / (total_weight or 1.0)).alias("share"))
        .select("*", F.posexplode(F.lit(network_forecast)).alias("week", "network"))
        .join(
            weekly_counts.filter(F.col("week") >= 0),
            [*trade_lane_columns(), "week"],
            "left",
        )
        .select(
            *trade_lane_columns(),
            F.date_add(start_date, F.col("week") * 7).alias("week_start"),
            zero_if_null("count").alias("actual_count"),
            (F.col("share") * F.col("network")).alias("forecast"),
        )
    )

"""Multivariate anomaly detection on trip distance, duration and charges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.times import duration_minutes
from meterlake.operators.labels import with_zone
from meterlake.operators.outliers import outlier_scores
from meterlake.plans.inputs import read_clean_trips, read_zone_lookup
from meterlake.sources.dictionary import METERED_RATE
from meterlake.sources.schemas import AIRPORT_LABELS, TRIP_KEY

# Segments are scored separately, because a normal flat airport fare would be an outlier among metered city trips.
SEGMENTS = ("city_metered", "city_other", "airport_metered", "airport_other")

# Features are log-transformed, so this treats differences of about 5% as noise.
_NOISE = 0.05


def score_trips(
    trips: DataFrame, zones: DataFrame, airport_labels: Sequence[str] = AIRPORT_LABELS
) -> DataFrame:
    """Add each trip's ``segment``, within-segment ``anomaly_score`` and top contributing feature, ``main_factor``.

    Typical trips score about 1; scores above 3 warrant review. ``main_factor`` is 'distance',
    'duration', 'fare', 'tip' or 'extras' (the total minus fare and tip). Cleaning does not remove
    NaN or infinite values, so they are flagged here.
    """
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    features = {
        "distance": F.col("trip_distance"),
        "duration": duration_minutes(),
        "fare": fare,
        "tip": tip,
        # Avoid using the total itself: it includes any mistyped fare, and the correlation would mask the error.
        "extras": F.col("total_amount") - fare - tip,
    }
    enriched = with_zone(trips, zones, "pulocationid", pickup_service="service_zone")
    enriched = with_zone(
        enriched, zones, "dolocationid", dropoff_service="service_zone"
    )
    is_airport = F.col("pickup_service").isin(*airport_labels) | F.col(
        "dropoff_service"
    ).isin(*airport_labels)
    location_type = F.when(is_airport, "airport").otherwise("city")
    rate_type = F.when(F.col("ratecodeid") == METERED_RATE, "metered").otherwise(
        "other"
    )
    trip_features = enriched.withColumns(
        {"segment": F.concat_ws("_", location_type, rate_type), **features}
    )
    trip_features = trip_features.withColumns(
        {name: _signed_log(name) for name in features}
    )
    scored = outlier_scores(trip_features, list(features), "segment", SEGMENTS, _NOISE)
    return scored.select(*trips.columns, "segment", "anomaly_score", "main_factor")


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, airport_labels: Sequence[str] = AIRPORT_LABELS
) -> DataFrame:
    """Compute an anomaly score for each clean trip relative to its segment."""
    scored = score_trips(
        read_clean_trips(spark, data_dir),
        read_zone_lookup(spark, data_dir),
        airport_labels,
    )
    measures = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    return scored.select(
        *TRIP_KEY, *measures, "segment", "anomaly_score", "main_factor"
    )


def _signed_log(column_name: str) -> Column:
    """Apply a sign-preserving log1p transform, which is defined for zero and negative values."""
    return F.signum(column_name) * F.log1p(F.abs(column_name))

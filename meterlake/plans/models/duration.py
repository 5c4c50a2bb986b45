"""Predict trip duration from features available at pickup time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.times import MAX_TRIP_MINUTES, MIN_TRIP_MINUTES, is_weekend
from meterlake.operators.cleaning import filter_clean_trips, filter_plausible_trips
from meterlake.operators.effects import EffectsModel, fit_effects
from meterlake.operators.labels import with_zone
from meterlake.plans.inputs import (
    get_file_month_range,
    read_raw_trips,
    read_zone_lookup,
)
from meterlake.sources.schemas import PICKUP, ROUTE

_FACTORS = (
    "time_slot",
    "distance_band",
    "pickup_borough",
    "pickup_service",
    "dropoff_service",
)


def fit_duration_model(trips: DataFrame, zones: DataFrame) -> EffectsModel:
    """Fit a duration model on trips that have a ``minutes`` column.

    Rush hours and central zones have a multiplicative effect on duration, so the model is additive
    on the log scale. This also targets the median, which minimises absolute error.
    """
    return fit_effects(
        _with_features(trips, zones),
        F.log("minutes"),
        _FACTORS,
        slopes=["log_distance"],
    )


def predict_durations(
    model: EffectsModel, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add ``predicted_minutes``, clamped to the plausible range, or null if the training set was empty."""
    estimate = F.exp("prediction")
    clamped = (
        F.when(estimate < MIN_TRIP_MINUTES, MIN_TRIP_MINUTES)
        .when(estimate > MAX_TRIP_MINUTES, MAX_TRIP_MINUTES)
        .otherwise(estimate)
    )
    return model.predict(_with_features(trips, zones)).select(
        *trips.columns, clamped.alias("predicted_minutes")
    )


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier file months and predict the duration of each plausible trip in the latest one."""
    raw_trips = read_raw_trips(spark, data_dir)
    zones = read_zone_lookup(spark, data_dir)
    _, latest_month = get_file_month_range(raw_trips)
    trips = filter_plausible_trips(filter_clean_trips(raw_trips))
    model = fit_duration_model(trips.filter(F.col("file_month") < latest_month), zones)
    return predict_durations(
        model, trips.filter(F.col("file_month") == latest_month), zones
    ).select(
        PICKUP,
        *ROUTE,
        "trip_distance",
        F.col("minutes").alias("actual_minutes"),
        "predicted_minutes",
    )


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    trips = with_zone(
        trips,
        zones,
        "pulocationid",
        pickup_borough="borough",
        pickup_service="service_zone",
    )
    trips = with_zone(trips, zones, "dolocationid", dropoff_service="service_zone")
    log_distance = F.log(F.greatest("trip_distance", F.lit(0.05)))
    return trips.withColumns(
        {
            "time_slot": F.hour(PICKUP) + 24 * is_weekend().cast("int"),
            "log_distance": log_distance,
            "distance_band": F.floor(log_distance * 2),
        }
    )

"""Predict whether trips with an unknown payment type were paid in cash or by card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import finite
from meterlake.functions.times import is_weekend
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.effects import EffectsModel, fit_effects
from meterlake.operators.labels import with_zone
from meterlake.plans.inputs import (
    get_file_month_range,
    read_raw_trips,
    read_zone_lookup,
)
from meterlake.sources.dictionary import CARD, CASH, STANDARD_CODES, UNKNOWN_PAYMENT
from meterlake.sources.schemas import PICKUP, ROUTE

# Tips are recorded for card payments only, so tip and total amounts must be excluded to avoid target leakage.
_FACTORS = (
    "pulocationid",
    "pickup_borough",
    "dropoff_service",
    "day_part",
    "weekend",
    "distance_band",
    "party",
)

_KNOWN_PAYMENT_TYPES = [
    code for code in STANDARD_CODES["payment_type"] if code != UNKNOWN_PAYMENT
]
_MISSING_PASSENGER_COUNT_WEIGHT = 0.1


def fit_cash_model(trips: DataFrame, zones: DataFrame) -> EffectsModel:
    """Fit a logistic regression for cash versus card on trips with either payment type.

    The passenger count is usually missing when the payment type is, but rarely in labelled trips.
    The training set is therefore augmented with a low-weight copy of each trip with ``party`` set to
    null, so that predictions are calibrated for that case.
    """
    labelled = _with_features(
        trips.filter(F.col("payment_type").isin(CARD, CASH)), zones
    )
    augmented = labelled.withColumn("hidden", F.explode(F.lit([False, True])))
    return fit_effects(
        augmented.withColumn("party", F.when(~F.col("hidden"), F.col("party"))),
        (F.col("payment_type") == CASH).cast("double"),
        _FACTORS,
        logistic=True,
        weight=F.when(F.col("hidden"), _MISSING_PASSENGER_COUNT_WEIGHT).otherwise(1.0),
    )


def predict_cash(model: EffectsModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``cash_probability``, defaulting to 0.5 if the training set was empty."""
    probability = F.coalesce("prediction", F.lit(0.5)).alias("cash_probability")
    return model.predict(_with_features(trips, zones)).select(
        *trips.columns, probability
    )


def score_unknown_payments(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Score clean trips with an unknown payment type (``kind`` 'unknown') and a holdout set (``kind`` 'check').

    The holdout set is the latest file month's card and cash trips. The model is trained on earlier months only.
    """
    _, latest_month = get_file_month_range(raw_trips)
    trips = filter_clean_trips(raw_trips)
    payment_type = F.col("payment_type")
    model = fit_cash_model(trips.filter(F.col("file_month") < latest_month), zones)
    is_unknown = payment_type.isNull() | ~payment_type.isin(_KNOWN_PAYMENT_TYPES)
    to_score = trips.filter(
        is_unknown
        | (payment_type.isin(CARD, CASH) & (F.col("file_month") == latest_month))
    )
    return predict_cash(
        model,
        to_score.withColumn("kind", F.when(is_unknown, "unknown").otherwise("check")),
        zones,
    )


def unknown_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cash probability of trips with an unknown payment type, plus a holdout set for validation."""
    scored = score_unknown_payments(
        read_raw_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )
    return scored.select(
        "kind",
        "file_month",
        PICKUP,
        *ROUTE,
        "payment_type",
        "total_amount",
        "cash_probability",
    )


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    trips = with_zone(trips, zones, "pulocationid", pickup_borough="borough")
    trips = with_zone(trips, zones, "dolocationid", dropoff_service="service_zone")
    passenger_count = finite("passenger_count")
    return trips.withColumns(
        {
            "day_part": F.floor(F.hour(PICKUP) / 2),
            "weekend": is_weekend(),
            "distance_band": F.floor(F.log(finite("trip_distance"))),
            "party": F.when(passenger_count >= 4, 4).when(
                passenger_count >= 0, F.floor(passenger_count)
            ),
        }
    )

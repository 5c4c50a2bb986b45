"""Estimate the metered tariff from observed fares using linear regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.cleaning import filter_plausible_trips
from meterlake.plans.inputs import read_clean_trips
from meterlake.sources.dictionary import METERED_RATE

MAX_FARE = 500

# Miles and minutes are considered collinear when their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate by least squares for each file month, and report the RMSE.

    A single aggregation computes the means and covariances for all months; the normal equations are then
    solved in closed form. The coefficients and RMSE are null if miles and minutes are collinear or either is constant.
    """
    miles = "trip_distance"
    fare = F.col("fare_amount")
    metered_trips = filter_plausible_trips(trips).filter(
        (F.col("ratecodeid") == METERED_RATE) & (fare > 0) & (fare <= MAX_FARE)
    )

    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop("minutes")
    cov_miles_minutes = F.covar_pop(miles, "minutes")
    cov_fare_miles = F.covar_pop(fare, miles)
    cov_fare_minutes = F.covar_pop(fare, "minutes")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    # Rounding error from merging partial aggregates can give a constant column a non-zero variance.
    both_vary = (F.min(miles) < F.max(miles)) & (F.min("minutes") < F.max("minutes"))
    divisor = F.when(
        both_vary & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes),
        determinant,
    )
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    residual_variance = (
        F.var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return metered_trips.groupBy("file_month").agg(
        F.count("*").alias("trip_count"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg("minutes")).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each file month to detect tariff changes."""
    return fit_tariffs(read_clean_trips(spark, data_dir))

"""Monthly accounting reports: revenue net of duplicates and cancellations, and the full historical series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import is_finite, sum_columns, trip_aggregates
from meterlake.functions.times import pickup_month
from meterlake.jobs.backfill import UNIFIED_TYPES
from meterlake.operators.cleaning import is_clean, filter_clean_trips
from meterlake.operators.duplicates import deduplicate_trips, summarise_with_reversals
from meterlake.operators.layouts import union_layouts
from meterlake.plans.inputs import (
    read_clean_trips,
    read_historical_trips,
    read_raw_trips,
)
from meterlake.sources.dictionary import CARD
from meterlake.sources.schemas import TRIP_KEY


def net_revenue(trips: DataFrame) -> DataFrame:
    """Compute 'gross', 'copied', 'cancelled' and 'net' trip counts and revenue per pickup month from raw ``trips``.

    Gross covers clean trips with a finite total amount, as counted in Silver. Redelivered duplicates are
    subtracted first. Each distinct reversal then cancels one remaining charge with the same trip key and amount.
    All rows are shuffled once for deduplication. Only reversal candidates are regrouped by trip; the rest
    are aggregated to one row per month.
    """
    is_charge = is_clean()
    is_reversal = F.col("total_amount") < 0
    amount = F.abs("total_amount")

    def aggregate_monthly(billed_trips: DataFrame, maybe_reversed: Column) -> DataFrame:
        bill_key = F.when(maybe_reversed, F.struct(*TRIP_KEY, amount)).alias("bill")
        copy_count = F.when(is_charge, F.col("copies")).otherwise(0)
        bill_totals = (
            deduplicate_trips(billed_trips)
            .groupBy(pickup_month(), bill_key)
            .agg(
                *_revenue_aggregates("gross", copy_count, amount),
                *_revenue_aggregates(
                    "copied", F.greatest(copy_count - 1, F.lit(0)), amount
                ),
                *_revenue_aggregates("distinct", F.least(copy_count, F.lit(1)), amount),
                F.count_if(is_reversal).alias("reversals"),
            )
        )
        charge_count = F.col("distinct_trips")
        cancelled_count = F.least("distinct_trips", "reversals")
        amount_per_charge = F.col("distinct_revenue") / charge_count
        return (
            bill_totals.filter(charge_count > 0)
            .groupBy("pickup_month")
            .agg(
                *sum_columns(
                    "gross_trips", "gross_revenue", "copied_trips", "copied_revenue"
                ),
                *_revenue_aggregates("cancelled", cancelled_count, amount_per_charge),
                *_revenue_aggregates(
                    "net", charge_count - cancelled_count, amount_per_charge
                ),
            )
        )

    monthly_totals = summarise_with_reversals(
        trips.filter(is_finite("total_amount") & (is_charge | is_reversal)),
        aggregate_monthly,
    )
    return monthly_totals.groupBy("pickup_month").agg(
        *sum_columns(*monthly_totals.columns[1:])
    )


def monthly_history(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute trip count, revenue and card payment share per pickup month and layout over all clean trips."""
    trips = filter_clean_trips(union_layouts(layouts, UNIFIED_TYPES))
    card_share = F.count_if(F.col("payment_type") == CARD) / F.count("*")
    return trips.groupBy(pickup_month(), "layout").agg(
        *trip_aggregates(), card_share.alias("card_share")
    )


def gold_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much Silver overstates monthly revenue by including duplicate and cancelled trips."""
    return net_revenue(read_raw_trips(spark, data_dir))


def gold_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the CSV exports, the archive and the current files into one monthly time series."""
    return monthly_history(
        {
            "current": read_clean_trips(spark, data_dir),
            **read_historical_trips(spark, data_dir),
        }
    )


def _revenue_aggregates(
    prefix: str, trip_count: Column, amount: Column
) -> list[Column]:
    return [
        F.sum(trip_count).alias(f"{prefix}_trips"),
        F.sum(trip_count * amount).alias(f"{prefix}_revenue"),
    ]

"""Incrementally maintain daily revenue from a stream of corrections that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.measures import finite, is_finite, sum_columns
from meterlake.functions.times import pickup_date
from meterlake.jobs.corrections import CorrectionLedger
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.duplicates import (
    apply_corrections,
    filter_matching_trips,
    restated_trips,
)
from meterlake.sources.pickup_log import PickupLog, build_minute_filter
from meterlake.sources.schemas import TRIP_KEY
from meterlake.sources.versioned import VersionedTable
from meterlake.streaming.batches import add_totals, start_batches

_LEDGER = "daily_revenue_ledger"
_GROUP_KEYS = ("pickup_date", "payment_type")

# Amounts are encoded as integer units. Unit size depends on the magnitude bucket, each spanning _MAGNITUDE_BITS bits.
_MAGNITUDE_BITS = 8
_FRACTION_BITS = 52
_LEAST_MAGNITUDE = -120


def daily_revenue(
    spark: SparkSession, gold_root: str, grain: str = "month"
) -> VersionedTable:
    """Return the mart maintained by ``start_corrections``: trip count and revenue by pickup date and payment type."""
    return VersionedTable(spark, f"{gold_root}/daily_revenue", "pickup_date", grain)


def start_corrections(
    corrections: DataFrame,
    trips: DataFrame,
    gold_root: str,
    grain: str = "month",
    every: str | None = None,
) -> StreamingQuery:
    """Bootstrap the mart from raw ``trips`` on the first run, then update it as corrections arrive.

    Each micro-batch is added to the ledger. The amounts it supersedes are looked up by pickup minute in the
    ledger and in a narrow, sorted copy of the original trips. They are subtracted and the new amounts added.
    The underlying sums are integers, so retracting a very large amount leaves no floating-point error.
    """
    spark = corrections.sparkSession
    originals_log = PickupLog(spark, f"{gold_root}/original_bills")
    ledger = CorrectionLedger(spark, f"{gold_root}/{_LEDGER}")
    exact_totals = VersionedTable(
        spark, f"{gold_root}/daily_revenue_exact", "pickup_date", grain
    )
    mart = daily_revenue(spark, gold_root, grain)

    def refresh_mart() -> None:
        published_commit = mart.progress.get("exact", 0)
        if published_commit < exact_totals.commits:
            periods = exact_totals.written_after(published_commit)
            mart.commit(
                _totals_to_revenue(exact_totals.read(periods)),
                periods,
                exact=exact_totals.commits,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in ledger.batches:
            ledger.take_in(batch_df)
        latest_df = ledger.read([batch_id])
        minute_filter = build_minute_filter(latest_df)
        replaced_df = filter_matching_trips(
            originals_log.read(minutes=minute_filter), latest_df
        )
        if batch_id:
            replaced_df = apply_corrections(
                replaced_df,
                filter_matching_trips(
                    ledger.read(range(batch_id), minute_filter), latest_df
                ),
            )
        deltas_df = _compute_exact_totals(restated_trips(latest_df), 1).union(
            _compute_exact_totals(replaced_df, -1)
        )
        add_totals(exact_totals, deltas_df, [*_GROUP_KEYS, "magnitude"], batch_id)
        refresh_mart()

    if not originals_log.batches:
        originals_log.append(
            filter_clean_trips(trips).select(*TRIP_KEY, "payment_type", "total_amount")
        )
    if not exact_totals.exists:
        exact_totals.commit(_compute_exact_totals(originals_log.read(), 1), [])
    refresh_mart()
    return start_batches(corrections, process_batch, gold_root, _LEDGER, every)


def _compute_exact_totals(trips_df: DataFrame, sign: int) -> DataFrame:
    """Aggregate signed trip counts and units by group key and magnitude (null for non-finite amounts)."""
    magnitude = F.greatest(
        F.floor(F.log2("total_amount") / _MAGNITUDE_BITS), F.lit(_LEAST_MAGNITUDE)
    )
    bucketed_df = trips_df.withColumn(
        "magnitude", F.when(is_finite("total_amount"), magnitude)
    )
    units = (
        (sign * finite("total_amount") / _magnitude_unit())
        .cast("bigint")
        .cast("decimal(38, 0)")
    )
    grouped = bucketed_df.groupBy(pickup_date(), "payment_type", "magnitude")
    return grouped.agg(
        (sign * F.count("*")).alias("trip_count"), F.sum(units).alias("units")
    )


def _totals_to_revenue(totals_df: DataFrame) -> DataFrame:
    revenue = F.sum(F.col("units").cast("double") * _magnitude_unit()).alias("revenue")
    return (
        totals_df.filter(F.col("trip_count") > 0)
        .groupBy(*_GROUP_KEYS)
        .agg(*sum_columns("trip_count"), revenue)
    )


def _magnitude_unit() -> Column:
    return F.pow(2.0, F.col("magnitude") * _MAGNITUDE_BITS - _FRACTION_BITS)

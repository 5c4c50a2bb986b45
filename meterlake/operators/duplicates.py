"""Handle multiple records for the same trip: redelivered duplicates, reversals and corrections."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import is_finite
from meterlake.functions.times import pickup_date
from meterlake.operators import bloom
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.skew import join_broadcast_or_salted
from meterlake.sources.schemas import TRIP_KEY
from meterlake.sources.workspace import materialise

# Sentinel epoch days: a null pickup sorts before every date, and the last range ends after every date.
_FIRST_DAY, _END_DAY = -(2**31), 2**31

# This many trips produce a hash table of about 150 MB.
RECORDS_PER_TASK = 500_000
_NUM_BUCKETS = 4096


def content_hash_bucket(content: Sequence[str]) -> Column:
    """Hash the ``content`` columns into one of a few thousand buckets, so duplicates share a bucket."""
    return F.pmod(F.xxhash64(*content), F.lit(_NUM_BUCKETS))


def aggregate_duplicates(
    rows: DataFrame,
    content: Sequence[str],
    *measures: Column,
    sizes: Mapping[int, int] | None = None,
    distinct_rows: int = 0,
) -> DataFrame:
    """Compute ``groupBy(content).agg(measures)``, optimised for wide, mostly unique records.

    Map-side aggregation does not shrink such data, and makes each task hold its whole input in memory. Rows
    are instead counted and repartitioned unaggregated, with the partition count based on the row count. Only
    skewed hash buckets are pre-aggregated, so a heavily duplicated record still collapses before the shuffle.

    Pass the row counts per ``content_hash_bucket`` as ``sizes`` to skip the count. Rows known to be distinct
    cannot cause skew, so they may be omitted from ``sizes`` and counted in ``distinct_rows`` instead.
    """
    bucket = content_hash_bucket(content)
    if sizes is None:
        sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(sizes.values()) / _NUM_BUCKETS + RECORDS_PER_TASK
    hot_ids = [bucket_id for bucket_id, size in sizes.items() if size > threshold]
    min_tasks = math.ceil(
        (distinct_rows + sum(size for size in sizes.values() if size <= threshold))
        / RECORDS_PER_TASK
    )
    num_partitions = max(min_tasks, rows.sparkSession.sparkContext.defaultParallelism)

    unskewed_rows = rows.filter(~bucket.isin(hot_ids)) if hot_ids else rows
    result = (
        unskewed_rows.repartition(num_partitions, *content)
        .groupBy(*content)
        .agg(*measures)
    )
    return (
        result.union(rows.filter(bucket.isin(hot_ids)).groupBy(*content).agg(*measures))
        if hot_ids
        else result
    )


def deduplicate_trips(trips: DataFrame, delivery_col: str = "file_month") -> DataFrame:
    """Deduplicate on all columns except ``delivery_col``, keeping its earliest value and a ``copies`` count."""
    content = [name for name in trips.columns if name != delivery_col]
    return aggregate_duplicates(
        trips,
        content,
        F.min(delivery_col).alias(delivery_col),
        F.count("*").alias("copies"),
    )


def summarise_with_reversals(
    bills: DataFrame, summarise: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Apply ``summarise`` to bills with finite amounts, passing a predicate for possible reversal matches.

    The predicate is a Bloom filter on the reversals' trip keys and amounts. Reversals are rare, so it keeps
    nearly all bills out of the shuffle. To bound the filter size, pickup dates are split into ranges whose
    reversals fit in one filter, and each range is summarised and materialised separately.
    """
    digest = F.xxhash64(*TRIP_KEY, F.abs("total_amount")).alias("digest")
    day = F.coalesce(F.unix_date(pickup_date()), F.lit(_FIRST_DAY)).alias("day")
    reversals = materialise(
        bills.filter(F.col("total_amount") < 0).select(day, digest).distinct()
    ).read()
    range_starts, range_sizes = [_FIRST_DAY], [0]
    for epoch_day, count in sorted(reversals.groupBy("day").count().collect()):
        if range_sizes[-1] and range_sizes[-1] + count > bloom.CAPACITY:
            range_starts.append(epoch_day)
            range_sizes.append(0)
        range_sizes[-1] += count

    summaries = []
    for start, end, size in zip(
        range_starts, [*range_starts[1:], _END_DAY], range_sizes
    ):
        digests = reversals.filter(F.col("day").between(start, end - 1)).select(
            "digest"
        )
        summary = summarise(
            bills.filter(day.between(start, end - 1)),
            bloom.bloom_might_contain(digest, digests, size),
        )
        summaries.append(materialise(summary).read())
    return reduce(DataFrame.union, summaries)


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count the cancelled charges for each trip and amount that has a reversal (a negative bill).

    A reversal cancels at most one charge of exactly the same amount. Charges and reversals are counted
    rather than paired, so the cost stays linear regardless of how many duplicates a trip has.
    """
    amount = F.col("total_amount")

    def count_charges_and_reversals(
        bills: DataFrame, maybe_reversed: Column
    ) -> DataFrame:
        grouped = bills.filter(maybe_reversed).groupBy(
            *TRIP_KEY, F.abs(amount).alias("amount")
        )
        counts = grouped.agg(
            F.count_if(amount > 0).alias("n_charges"),
            F.count_if(amount < 0).alias("n_reversals"),
        )
        return counts.filter(F.col("n_reversals") > 0)

    n_matched = F.least("n_charges", "n_reversals")
    return summarise_with_reversals(
        trips.filter(is_finite("total_amount") & (amount != 0)),
        count_charges_and_reversals,
    ).withColumns(
        {
            "n_matched": n_matched,
            "n_orphans": F.col("n_reversals") - n_matched,
            "cancelled_amount": n_matched * F.col("amount"),
        }
    )


def latest_corrections(corrections: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest correction per trip by ``issued_at``, then ``correction_id``, then ``tie_breakers``."""
    value_cols = [name for name in corrections.columns if name.lower() not in TRIP_KEY]
    latest = F.max_by(
        F.struct(*value_cols), F.struct("issued_at", "correction_id", *tie_breakers)
    ).alias("winner")
    return (
        corrections.groupBy(*TRIP_KEY)
        .agg(latest)
        .select(*TRIP_KEY, "winner.*")
        .select(*corrections.columns)
    )


def newer_corrections(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each trip's latest incoming correction if newer than all ``existing`` ones. Redeliveries are ignored."""
    combined = incoming.withColumn("_known", F.lit(False)).unionByName(
        existing.withColumn("_known", F.lit(True))
    )
    return (
        latest_corrections(combined, "_known").filter(~F.col("_known")).drop("_known")
    )


def filter_matching_trips(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose trip key also appears in the ``stored`` table."""
    return join_broadcast_or_salted(
        rows, stored.select(*TRIP_KEY), TRIP_KEY, "left_semi", null_safe=True
    )


def restated_trips(latest: DataFrame) -> DataFrame:
    """Filter the ``latest`` corrections to those that are not withdrawn and pass the cleaning rules."""
    return filter_clean_trips(latest.filter(~F.col("withdrawn")))


def apply_corrections(clean_trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all rows of each corrected trip with its latest correction, or drop them if it is withdrawn or invalid.

    The result has the columns of ``clean_trips``; columns missing from ``corrections`` are null in restated rows.
    """
    unchanged = join_broadcast_or_salted(
        clean_trips,
        corrections.select(*TRIP_KEY),
        TRIP_KEY,
        "left_anti",
        null_safe=True,
    )
    restated = restated_trips(latest_corrections(corrections))
    return unchanged.unionByName(restated, allowMissingColumns=True).select(
        *clean_trips.columns
    )

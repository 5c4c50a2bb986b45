"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.lookups import broadcast_if_small, join_null_safe
from meterlake.operators.ordering import with_positions
from meterlake.sources.workspace import materialise

_DIGEST_COLUMNS = ["_digest_high", "_digest_low"]
COPIES_PER_CHUNK = 1 << 18


def stratified_sample(
    rows: DataFrame, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's ``n`` rows and add a ``weight`` column.

    Each row gets a sampling key, hashed from its content and its copy number among identical rows;
    the rows with the lowest keys are selected. All rows are therefore equally likely, duplicates are
    sampled independently, and the result does not depend on input order or partitioning. Selection
    runs on row digests, so full rows are shuffled only if they are candidates.
    """
    strata = materialise(
        _compute_stratum_quotas(rows, stratum, one_in),
        F.sum("_quota").alias("rows_due"),
    )
    quotas = broadcast_if_small(strata.read())
    # xxhash64 skips nulls, so hash their positions too; otherwise the same values in different columns could collide.
    null_hash = F.expr(
        " ^ ".join(
            f"IF(`{name}` IS NULL, xxhash64({index}), 0)"
            for index, name in enumerate(rows.columns)
        )
    )
    hashed = rows.withColumns(
        {
            name: F.xxhash64(F.lit(f"{seed}{name}"), null_hash, *rows.columns)
            for name in _DIGEST_COLUMNS
        }
    )

    digest_counts = hashed.groupBy(*_DIGEST_COLUMNS, stratum).count()
    candidate_keys = materialise(
        _keys_below_cutoff(join_null_safe(digest_counts, quotas, [stratum]), stratum)
    )
    selected_keys = with_positions(candidate_keys, [stratum]).filter(
        F.col("below") < F.col("_quota")
    )
    selected_digests = materialise(selected_keys.select(*_DIGEST_COLUMNS, "_copy"))
    if selected_digests.rows != (strata.metrics["rows_due"] or 0):
        raise ValueError(
            f"seed {seed} left a stratum short of low tickets; choose another"
        )

    selected_duplicates = (
        selected_digests.read()
        .filter(F.col("_copy") > 1)
        .select(*_DIGEST_COLUMNS, F.lit(True).alias("_copy_won"))
    )
    flagged = hashed.join(
        broadcast_if_small(materialise(selected_duplicates.distinct()).read()),
        _DIGEST_COLUMNS,
        "left",
    )
    candidates = join_null_safe(flagged, quotas, [stratum]).filter(
        _first_key_below_cutoff() | F.col("_copy_won")
    )
    distinct_candidates = candidates.select(
        *_DIGEST_COLUMNS, *rows.columns, "weight"
    ).distinct()
    return distinct_candidates.join(selected_digests.read(), _DIGEST_COLUMNS).drop(
        *_DIGEST_COLUMNS, "_copy"
    )


def _compute_stratum_quotas(rows: DataFrame, stratum: str, one_in: int) -> DataFrame:
    """Compute each stratum's sample size, weight, and a key cutoff that almost certainly yields enough candidates."""
    size = F.col("count")
    quota = F.expr(f"(count + {one_in - 1:d}) div {one_in:d}")
    # By the Chernoff bound, the probability of fewer than ``quota`` keys below the cutoff is less than e**-50.
    cutoff = (quota + 10 * F.sqrt(quota) + 100) / size
    sizes = rows.groupBy(stratum).count()
    return sizes.select(
        stratum,
        quota.alias("_quota"),
        cutoff.alias("_cutoff"),
        (size / quota).alias("weight"),
    )


def _sampling_key(copy: Column) -> Column:
    """Hash a row's digest and copy number to a value in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(*_DIGEST_COLUMNS, copy.cast("bigint")), 11
    ) / float(1 << 53)


def _first_key_below_cutoff() -> Column:
    return _sampling_key(F.lit(1)) < F.col("_cutoff")


def _keys_below_cutoff(counted: DataFrame, stratum: str) -> DataFrame:
    """Return all sampling keys below the cutoff. Heavily duplicated rows are numbered in chunks across tasks."""
    copy_count = F.col("count")
    start = F.col("_start")
    cutoff = F.col("_cutoff")
    chunks = (
        counted.filter((copy_count > 1) | _first_key_below_cutoff())
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(1), copy_count, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(
            counted.sparkSession.sparkContext.defaultParallelism,
            *_DIGEST_COLUMNS,
            "_start",
        )
    )
    numbered = chunks.withColumn(
        "_copy",
        F.explode(F.sequence(start, F.least(start + COPIES_PER_CHUNK - 1, copy_count))),
    )
    candidate_keys = numbered.withColumn("value", _sampling_key(F.col("_copy"))).filter(
        F.col("value") < cutoff
    )
    return candidate_keys.select(
        *_DIGEST_COLUMNS, "_copy", stratum, "_quota", "value", F.lit(1).alias("n")
    )

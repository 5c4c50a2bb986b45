"""Data quality gate for Silver: check each monthly file against thresholds, then release or quarantine all of it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import SchemaError
from meterlake.jobs.gold import from_files
from meterlake.operators.balancing import rebalance_if_high_fanout
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.labels import with_pickup_zone, with_zone
from meterlake.operators.lookups import lookup, require_unique
from meterlake.parallel import run_in_parallel
from meterlake.sources import sinks
from meterlake.sources.schemas import PICKUP
from meterlake.sources.versioned import VersionedTable
from meterlake.sources.workspace import materialise


class QualityRule(NamedTuple):
    """At most ``percent`` of a file's rows may fail the SQL predicate ``test``. Null counts as a failure.

    The predicate can use any trip column and ``listed_zone``, the pickup zone id if it exists in the lookup.
    """

    name: str
    test: str
    percent: float


STANDARD_RULES = (
    QualityRule(
        "not_clean", "nanvl(trip_distance, 1) > 0 AND nanvl(total_amount, 1) > 0", 10
    ),
    QualityRule("no_zone", "listed_zone IS NOT NULL", 3),
    QualityRule(
        "other_month", f"trunc({PICKUP}, 'month') = trunc(file_month, 'month')", 5
    ),
    QualityRule("no_rate", "ratecodeid IS NOT NULL", 12),
)


class ReleaseGate:
    """Manages ``released`` clean trips, ``held`` files with their ``failed_rules``, and an audit log of results."""

    def __init__(self, spark: SparkSession, silver_root: str):
        self.released = VersionedTable(
            spark, f"{silver_root}/trips_released", "file_month", "day"
        )
        self.held = VersionedTable(
            spark, f"{silver_root}/trips_held", "file_month", "day"
        )
        self.verdicts_path = f"{silver_root}/release_verdicts"

    def admit(
        self,
        trips: DataFrame,
        zones: DataFrame,
        rules: Sequence[QualityRule] = STANDARD_RULES,
    ) -> DataFrame:
        """Validate each file in the raw ``trips`` independently, and return one result per file and rule.

        A file's rows atomically replace those written for it by any previous run. Reruns therefore create no
        duplicates, and different thresholds can release a quarantined file or quarantine a released one.
        """
        require_unique(zones, "locationid", "zone ids are")
        by_file = with_zone(
            trips, zones, "pulocationid", listed_zone="locationid"
        ).groupBy("file_month")
        failed_rules = F.filter("tests", lambda test: ~test["passed"])["rule"]
        evaluated = by_file.agg(
            F.array(*map(_evaluate_rule, rules)).alias("tests")
        ).withColumn("failed_rules", failed_rules)
        file_results = materialise(
            evaluated.withColumn("released", F.size("failed_rules") == 0)
        ).read()
        is_released = dict(
            file_results.select(
                F.col("file_month").cast("string"), "released"
            ).collect()
        )
        if None in is_released:
            raise SchemaError(
                "trips without a file_month belong to no file that could be judged"
            )

        rule_results = file_results.select("file_month", F.inline("tests"), "released")
        sinks.append(
            rule_results.withColumn("judged_at", F.lit(datetime.now(timezone.utc))),
            self.verdicts_path,
        )
        passed = trips.filter(
            from_files([month for month in is_released if is_released[month]])
        )
        failed = trips.filter(
            from_files([month for month in is_released if not is_released[month]])
        )
        outputs = {
            self.released: with_pickup_zone(filter_clean_trips(passed), zones),
            self.held: lookup(
                failed,
                file_results,
                "file_month",
                "file_month",
                {"failed_rules": "failed_rules"},
            ),
        }
        balanced = {
            table: rebalance_if_high_fanout(df, "file_month")
            for table, df in outputs.items()
        }
        commits = (
            partial(table.commit, df, is_released, regroup=False)
            for table, df in balanced.items()
        )
        run_in_parallel(trips.sparkSession, commits)
        return rule_results


def _evaluate_rule(rule: QualityRule) -> Column:
    n_rows = F.count("*")
    n_failed = F.count_if(~F.expr(rule.test).eqNullSafe(True))
    threshold = Fraction(str(rule.percent)) / 100
    return F.struct(
        F.lit(rule.name).alias("rule"),
        F.lit(float(rule.percent)).alias("limit_percent"),
        n_rows.alias("n_rows"),
        n_failed.alias("n_faulty"),
        (n_failed * threshold.denominator <= n_rows * threshold.numerator).alias(
            "passed"
        ),
    )

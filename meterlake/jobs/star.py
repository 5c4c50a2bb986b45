"""Star schema for reporting tools: one fact row per clean trip, and four dimensions with stable surrogate keys."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterlake.errors import IncompleteDatasetError, ReconciliationError
from meterlake.functions.measures import sum_columns, trip_aggregates
from meterlake.operators.balancing import rebalance_if_high_fanout
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.labels import UNKNOWN
from meterlake.operators.lookups import join_null_safe, lookup, require_unique
from meterlake.parallel import run_in_parallel
from meterlake.sources import files, sinks
from meterlake.sources.dictionary import CATEGORIES, get_code_labels
from meterlake.sources.editions import read_latest_snapshot, write_snapshot
from meterlake.sources.schemas import DROPOFF, MEASURES, PICKUP, ROUTE, TRIP_SCHEMA
from meterlake.sources.workspace import materialise

# Maps each trip code column to the foreign key that replaces it in the fact table.
FOREIGN_KEYS = {
    "pulocationid": "pickup_zone_key",
    "dolocationid": "dropoff_zone_key",
    "payment_type": "payment_key",
    "ratecodeid": "rate_key",
    "vendorid": "vendor_key",
}
DIMENSION_BY_COLUMN = dict.fromkeys(ROUTE, "zone") | CATEGORIES

_PASSTHROUGH_FIELDS = [
    TRIP_SCHEMA[name] for name in (PICKUP, DROPOFF, *MEASURES, "file_month")
]
_FACT_SCHEMA = StructType(
    [
        *(StructField(key, LongType()) for key in FOREIGN_KEYS.values()),
        *_PASSTHROUGH_FIELDS,
    ]
)


class StarSchema:
    """The fact and dimension tables under ``gold_root``."""

    def __init__(self, spark: SparkSession, gold_root: str):
        self._spark = spark
        self._root = gold_root
        self._facts_path = f"{gold_root}/fact_trip"

    def load(
        self, raw_trips: DataFrame, zones: DataFrame, dictionary: DataFrame
    ) -> int:
        """Load facts from complete monthly files, overwriting their partitions, and return the row count.

        Dimensions are updated first, so readers never see an orphaned key. A code absent from the lookups becomes
        an 'inferred' member and keeps its key if it is added later. Null codes map to the 'missing' member.
        """
        trips = filter_clean_trips(raw_trips)
        used_codes = materialise(
            _unpivot_by_dimension(
                trips, {column: column for column in FOREIGN_KEYS}, "code"
            ).distinct()
        ).read()
        lookups = {
            category: get_code_labels(dictionary, column)
            for column, category in CATEGORIES.items()
        }
        lookups["zone"] = zones.select("locationid", "zone")
        upserts = (
            partial(self._extend, name, df.toDF("code", "label"), used_codes)
            for name, df in lookups.items()
        )
        dimensions = dict(zip(lookups, run_in_parallel(self._spark, upserts)))

        for column, key in FOREIGN_KEYS.items():
            trips = lookup(
                trips,
                dimensions[DIMENSION_BY_COLUMN[column]],
                column,
                "code",
                {key: "member_key"},
            )
        keys = (
            F.when(F.isnull(column), 0).otherwise(F.col(key)).alias(key)
            for column, key in FOREIGN_KEYS.items()
        )
        facts = trips.select(
            *keys,
            *(F.col(field.name).cast(field.dataType) for field in _PASSTHROUGH_FIELDS),
        )
        balanced = rebalance_if_high_fanout(facts, "file_month")
        rows_written = sinks.replace_partitions(
            balanced, self._facts_path, ["file_month"]
        ).rows
        self.check()
        return rows_written

    def facts(self) -> DataFrame:
        """Read the fact table: each trip's five foreign keys, timestamps and measures."""
        files.require_complete(self._spark, self._facts_path)
        return self._spark.read.schema(_FACT_SCHEMA).parquet(self._facts_path)

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table: each member's ``code``, ``member_key``, ``label`` and ``status``."""
        members = read_latest_snapshot(self._spark, self._dimension_path(name))
        if members is None:
            raise IncompleteDatasetError(
                f"no dimension at {self._dimension_path(name)}"
            )
        return members

    def check(self) -> None:
        """Check referential integrity, raising unless every foreign key matches exactly one dimension member."""
        used_keys = _unpivot_by_dimension(
            self.facts(), FOREIGN_KEYS, "member_key"
        ).distinct()
        matches = used_keys.join(self._members(), used_keys.columns, "left")
        match_counts = matches.groupBy(*used_keys.columns).agg(
            F.count("status").alias("n")
        )
        if invalid := match_counts.filter(F.col("n") != 1).first():
            raise ReconciliationError(
                f"key {invalid.member_key} finds {invalid.n} members in {invalid.dimension}"
            )

    def member_totals(self) -> DataFrame:
        """Return the trip count and revenue for every member of every dimension. Zone totals use the pickup zone."""
        keys = {
            column: key
            for column, key in FOREIGN_KEYS.items()
            if column != "dolocationid"
        }
        subtotals = self.facts().groupBy(*keys.values()).agg(*trip_aggregates())
        unpivoted = _unpivot_by_dimension(
            subtotals, keys, "member_key", "trip_count", "revenue"
        )
        totals = unpivoted.groupBy("dimension", "member_key").agg(
            *sum_columns("trip_count", "revenue")
        )
        members = self._members()
        joined = members.join(totals, ["dimension", "member_key"], "left").fillna(
            0, "trip_count"
        )
        return joined.select(*members.columns, "trip_count", "revenue")

    def _extend(
        self, name: str, code_labels: DataFrame, used_codes: DataFrame
    ) -> DataFrame:
        require_unique(code_labels, "code", f"codes of {name} are")
        existing = read_latest_snapshot(self._spark, self._dimension_path(name))
        existing = (
            existing or self._spark.sql("SELECT bigint(NULL) AS code, 0L AS member_key")
        ).select("code", "member_key")
        codes = (
            used_codes.filter(F.col("dimension") == name)
            .select("code")
            .union(code_labels.select("code"))
        )
        next_key = existing.agg(F.max("member_key")).scalar() + F.row_number().over(
            Window.orderBy("code")
        )
        keyed = existing.union(
            codes.subtract(existing.select("code")).withColumn("member_key", next_key)
        )
        code_labels = code_labels.dropna(subset="code").withColumn(
            "listed", F.lit(True)
        )
        members = join_null_safe(keyed, code_labels, ["code"], "left")
        label = F.when(F.col("listed"), F.col("label")).otherwise(UNKNOWN)
        status = (
            F.when(F.col("listed"), "listed")
            .when(F.isnull("code"), "missing")
            .otherwise("inferred")
        )
        dimension = members.select(
            "code", "member_key", label.alias("label"), status.alias("status")
        )
        return write_snapshot(dimension, self._dimension_path(name))

    def _members(self) -> DataFrame:
        names = sorted(set(DIMENSION_BY_COLUMN.values()))
        dimensions = (
            self.dimension(name).select(F.lit(name).alias("dimension"), "*")
            for name in names
        )
        return reduce(DataFrame.union, dimensions)

    def _dimension_path(self, name: str) -> str:
        return f"{self._root}/dim_{name.lower()}"


def _unpivot_by_dimension(
    df: DataFrame, value_columns: dict[str, str], value_name: str, *passthrough: str
) -> DataFrame:
    """Unpivot ``value_columns``, keyed by source code column, into rows tagged with that column's ``dimension``."""
    entries = (
        F.struct(
            F.lit(DIMENSION_BY_COLUMN[column]).alias("dimension"),
            F.col(value).cast("bigint").alias(value_name),
        )
        for column, value in value_columns.items()
    )
    return df.select(F.inline(F.array(*entries)), *passthrough)

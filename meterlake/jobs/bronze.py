"""Bronze layer: raw inputs stored unchanged as Snappy Parquet, partitioned by ingestion date."""

from __future__ import annotations

import logging
import uuid
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import SchemaError
from meterlake.functions.measures import revenue
from meterlake.parallel import run_in_parallel
from meterlake.sources import files, sinks
from meterlake.sources.dictionary import conform_dictionary, read_dictionary
from meterlake.sources.readers import read_parquet_merged_schema, read_parquet
from meterlake.sources.run_record import RunRecord
from meterlake.sources.zone_csv import read_zones

DATE_PARTS = ("year", "month", "day")

_SNAPSHOT_MARKER = "_snapshot.json"

log = logging.getLogger(__name__)


def date_folder(ingest_date: date) -> str:
    """The folder of an ingestion date, such as ``year=2026/month=05/day=10``."""
    return "/".join(
        f"{part}={value}"
        for part, value in zip(DATE_PARTS, ingest_date.isoformat().split("-"))
    )


def folder_date(partition_path: str) -> date:
    """Parse the ingestion date from a partition path. Inverse of ``date_folder``."""
    return date(
        *(int(segment.partition("=")[2]) for segment in partition_path.split("/"))
    )


def with_ingest_date(rows: DataFrame, ingest_date: date | Column) -> DataFrame:
    """Add the date partition columns, zero-padded so that partition paths sort chronologically."""
    fields = F.split(F.lit(ingest_date).cast("string"), "-")
    return rows.withColumns({part: fields[i] for i, part in enumerate(DATE_PARTS)})


def write_dated(
    rows: DataFrame, path: str, ingest_date: date, keep_history: bool
) -> int:
    """Write rows to a date partition, overwriting only that partition if ``keep_history``, else the whole dataset."""
    if keep_history:
        require_same_types(rows, path, ingest_date)
    write = sinks.replace_partitions if keep_history else sinks.replace
    row_count = write(with_ingest_date(rows, ingest_date), path, DATE_PARTS).rows
    if not row_count:
        # An empty load must still overwrite its partition and persist the schema for readers.
        sinks.replace(
            rows.drop(*DATE_PARTS).limit(0), f"{path}/{date_folder(ingest_date)}"
        )
    if not keep_history:
        files.write_json(
            rows.sparkSession, f"{path}/{_SNAPSHOT_MARKER}", uuid.uuid4().hex
        )
    return row_count


def snapshot_id(spark: SparkSession, path: str) -> str | None:
    """Return the ID of the dataset's last full overwrite, or None if there has not been one."""
    return files.read_json(spark, f"{path}/{_SNAPSHOT_MARKER}")


def require_same_types(rows: DataFrame, path: str, ingest_date: date) -> None:
    """Raise ``SchemaError`` if a column's type differs from other partitions, which would break schema merging.

    Reads one Parquet footer per date partition.
    """
    spark = rows.sparkSession
    other_partitions = [
        f"{path}/{folder}"
        for folder in date_folders(spark, path)
        if folder != date_folder(ingest_date)
    ]
    sample_files = [
        f"{folder}/{name}"
        for folder in other_partitions
        for name in files.children(spark, folder)[:1]
    ]
    existing_types = (
        spark.read.parquet(*sample_files, mergeSchema=True).dtypes
        if sample_files
        else []
    )
    new_types = {name.lower(): dtype for name, dtype in rows.dtypes}
    for name, dtype in existing_types:
        if new_types.get(name.lower(), dtype) != dtype:
            raise SchemaError(
                f"{name} is {dtype} in {path}, but {new_types[name.lower()]} in the load of {ingest_date}"
            )


def date_folders(spark: SparkSession, path: str) -> list[str]:
    """List a dataset's ingestion date partition paths, oldest first."""
    return files.list_matching(spark, path, "year=*/month=*/day=*")


def read_partitioned(
    spark: SparkSession, path: str, ingest_date: date | None = None
) -> DataFrame:
    """Read a committed dataset or one date partition, casting any ``year``, ``month`` and ``day`` columns to int.

    Columns present in only some partitions are null in the others.
    """
    files.require_complete(spark, path)
    # Streaming output must be read from its root: only the metadata log there identifies committed files.
    if ingest_date and not files.exists(spark, f"{path}/{files.STREAM_LOG}"):
        df = spark.read.option("basePath", path).parquet(
            f"{path}/{date_folder(ingest_date)}"
        )
    else:
        df = spark.read.parquet(path, mergeSchema=len(ingest_dates(spark, path)) > 1)
    df = df.withColumns(
        {part: F.col(part).cast("int") for part in DATE_PARTS if part in df.columns}
    )
    return df.filter(F.make_date(*DATE_PARTS) == ingest_date) if ingest_date else df


def ingest_dates(spark: SparkSession, path: str) -> list[date]:
    """List a committed dataset's ingestion dates, oldest first, using only its partition paths."""
    files.require_complete(spark, path)
    return [folder_date(folder) for folder in date_folders(spark, path)]


class Bronze:
    """Reads and writes the trips, zones and code dictionary datasets under a Bronze root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.trips_path = f"{root}/trips"
        self.zones_path = f"{root}/zones"
        self.dictionary_path = f"{root}/data_dictionary"

    def require_outside(self, source_path: str) -> None:
        """Raise if ``source_path`` overlaps a Bronze dataset, since ingestion would overwrite the input."""
        for dataset_path in (self.trips_path, self.zones_path, self.dictionary_path):
            files.require_disjoint_paths(self.spark, source_path, dataset_path)

    def land_trips(
        self,
        trips: DataFrame,
        ingest_date: date,
        keep_history: bool = False,
        file_count: int | None = None,
    ) -> int:
        """Write raw trips unchanged and return the row count.

        Other ingestion dates are deleted unless ``keep_history`` is set. Rows are shuffled only if
        ``file_count`` is set, which repartitions them evenly into that many files.
        """
        _log_schema("trips", trips)
        output_df = trips.repartition(file_count) if file_count else trips
        return write_dated(output_df, self.trips_path, ingest_date, keep_history)

    def land_zones(self, zones: DataFrame) -> int:
        """Replace the zone lookup, which has no date folders, and return its size."""
        _log_schema("zones", zones)
        return sinks.replace(zones, self.zones_path).rows

    def land_dictionary(
        self, entries: DataFrame, ingest_date: date, keep_history: bool = False
    ) -> int:
        """Validate the code dictionary against its schema, write it and return the row count."""
        return write_dated(
            conform_dictionary(entries), self.dictionary_path, ingest_date, keep_history
        )

    def trips(self, ingest_date: date | None = None) -> DataFrame:
        """Read the trips for one ingestion date, or for all dates by default."""
        return read_partitioned(self.spark, self.trips_path, ingest_date)

    def inventory(self) -> DataFrame:
        """Return the row count and sum of finite ``total_amount`` values per ingestion date and monthly file."""
        grouped = self.trips().groupBy(*DATE_PARTS, "file_month")
        return grouped.agg(F.count("*").alias("n_rows"), revenue().alias("amount"))

    def zones(self) -> DataFrame:
        """Read the zone lookup."""
        files.require_complete(self.spark, self.zones_path)
        return read_parquet(self.spark, self.zones_path)

    def dictionary(self) -> DataFrame:
        """Read only the latest dictionary partition, since joining several versions would duplicate trips."""
        latest_date = ingest_dates(self.spark, self.dictionary_path)[-1]
        return read_partitioned(self.spark, self.dictionary_path, latest_date)


def ingest(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    root: str,
    ingest_date: date,
    dictionary_path: str | None = None,
    keep_history: bool = False,
    file_count: int | None = None,
    file_month: str | None = None,
) -> int:
    """Ingest Parquet trips, the zone CSV and the code dictionary (the standard one by default).

    Returns the trip count. All inputs are opened and validated before anything is overwritten, so a missing
    or invalid input leaves the previous load intact. See ``read_parquet_merged_schema`` for ``file_month``.
    """
    bronze = Bronze(spark, root)
    with RunRecord(spark, root, "bronze").stage("ingest") as stage:
        for source_path in filter(None, (trips_path, zones_path, dictionary_path)):
            bronze.require_outside(source_path)
        trips = read_parquet_merged_schema(spark, trips_path, file_month)
        if keep_history:
            require_same_types(trips, bronze.trips_path, ingest_date)
        zones = read_zones(spark, zones_path)
        dictionary = conform_dictionary(read_dictionary(spark, dictionary_path))
        write_tasks = [
            partial(bronze.land_trips, trips, ingest_date, keep_history, file_count),
            partial(bronze.land_zones, zones),
            partial(
                write_dated,
                dictionary,
                bronze.dictionary_path,
                ingest_date,
                keep_history,
            ),
        ]
        stage.rows, *_ = run_in_parallel(spark, write_tasks)
    return stage.rows


def ingest_trips(
    spark: SparkSession,
    trips_path: str,
    root: str,
    ingest_date: date,
    keep_history: bool = False,
) -> int:
    """Ingest trips without updating the lookup tables and return the row count."""
    bronze = Bronze(spark, root)
    with RunRecord(spark, root, "bronze").stage("trips") as stage:
        bronze.require_outside(trips_path)
        stage.rows = bronze.land_trips(
            read_parquet_merged_schema(spark, trips_path), ingest_date, keep_history
        )
    return stage.rows


def _log_schema(dataset: str, rows: DataFrame) -> None:
    log.info("Schema of %s: %s", dataset, rows.schema.simpleString())

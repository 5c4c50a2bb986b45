"""CLI subcommands. Each function's parameters define its command-line options.

A command returns a processed row count (logged), a DataFrame (printed) or a streaming query (awaited).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake.jobs import (
    audit,
    backfill,
    bronze,
    compaction,
    gold,
    profile,
    recode,
    silver,
)
from meterlake.jobs.bronze import Bronze
from meterlake.jobs.corrections import CorrectedTrips
from meterlake.jobs.medallion import Medallion, correct_lake
from meterlake.jobs.release import ReleaseGate
from meterlake.jobs.star import StarSchema
from meterlake.jobs.zone_history import ZoneHistory
from meterlake.jobs.zones import upsert
from meterlake.plans.catalog import named_queries, run_on_lake
from meterlake.plans.quality.run_logs import summarise_runs
from meterlake.sources import files, sinks
from meterlake.sources.file_months import FROM_PATH, with_file_month
from meterlake.sources.footers import summarise_codec_usage
from meterlake.sources.readers import (
    read_parquet_merged_schema,
    read_lines,
    read_parquet,
)
from meterlake.sources.run_record import read_runs
from meterlake.sources.schemas import AIRPORT_LABELS, CORRECTION_SCHEMA
from meterlake.sources.zone_csv import parse_by_header, read_zone_lines
from meterlake.streaming import dedup, layers, marts
from meterlake.streaming.batches import read_landing
from meterlake.streaming.corrections import start_corrections

Command = Callable[..., int | DataFrame | StreamingQuery]

COMMANDS: dict[str, Command] = {}


def command(name: str) -> Callable[[Command], Command]:
    """Register the decorated function as the CLI subcommand ``name``."""
    return lambda function: COMMANDS.setdefault(name, function)


@command("run")
def run_all_layers(
    spark: SparkSession,
    trips: str,
    zones: str,
    root: str,
    ingest_date: date | None = None,
    dictionary: str | None = None,
    file_month: str | None = None,
) -> DataFrame:
    """Run the Bronze, Silver and Gold pipeline, skipping stages completed by a previous attempt."""
    return Medallion(
        spark,
        trips,
        zones,
        root,
        ingest_date or date.today(),
        dictionary,
        file_month=file_month,
    ).run()


@command("bronze")
def land_bronze(
    spark: SparkSession,
    trips: str,
    zones: str,
    bronze_root: str,
    ingest_date: date | None = None,
    dictionary: str | None = None,
    keep_history: bool = False,
    file_count: int | None = None,
    file_month: str | None = None,
) -> int:
    """Ingest trips, the zone CSV and the code dictionary into Bronze."""
    day = ingest_date or date.today()
    return bronze.ingest(
        spark,
        trips,
        zones,
        bronze_root,
        day,
        dictionary,
        keep_history,
        file_count,
        file_month,
    )


@command("silver")
def build_silver(
    spark: SparkSession, bronze_root: str, silver_root: str, incremental: bool = False
) -> int:
    """Build Silver by cleaning the Bronze trips and enriching them with lookup labels."""
    if incremental:
        return sum(silver.update(spark, bronze_root, silver_root).values())
    return silver.build(spark, bronze_root, silver_root).rows


@command("gold")
def build_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    mart: Sequence[str] = gold.CORE_MARTS,
) -> int:
    """Rebuild the Gold marts from Silver."""
    return gold.build(spark, silver_root, gold_root, mart)


@command("preview")
def preview_silver(spark: SparkSession, silver_root: str, rows: int = 10) -> DataFrame:
    """Show a few Silver rows with the business columns."""
    return silver.preview(spark, silver_root, rows)


@command("profile")
def profile_input(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Report the size, schema, first rows and summary statistics of a Parquet or CSV input."""
    return profile.profile(spark, source, columns).statistics.orderBy("column_name")


@command("recode")
def recode_files(
    spark: SparkSession, source: str, target: str, codec: str = "snappy"
) -> int:
    """Recompress Parquet files and validate the output's schema, rows and codec."""
    return recode.recode(spark, source, target, codec).rows


@command("codecs")
def list_codecs(spark: SparkSession, source: str) -> DataFrame:
    """Report the compression codecs actually used by each column of a Parquet dataset."""
    return summarise_codec_usage(spark, source).orderBy("column_name", "codec")


@command("compact")
def compact_dataset(
    spark: SparkSession, target: str, max_files: int | None = None
) -> int:
    """Compact the small files in each partition of a dataset."""
    return sum(result.n_rows for result in compaction.compact(spark, target, max_files))


@command("backfill-csv")
def backfill_csv(spark: SparkSession, source: str, bronze_root: str) -> int:
    """Ingest CSV trip exports into Bronze and quarantine malformed lines."""
    trips, _ = backfill.ingest_csv_trips(read_lines(spark, source), bronze_root)
    return trips.rows


@command("backfill-archive")
def backfill_archive(
    spark: SparkSession, trips: str, archive: str, bronze_root: str
) -> int:
    """Ingest current and legacy-schema trips into a single Bronze table."""
    layouts = {
        "current": read_parquet(spark, trips),
        "archive": read_parquet(spark, archive),
    }
    return backfill.ingest_layouts(layouts, bronze_root).rows


@command("update-zones")
def update_zones(spark: SparkSession, zones: str, bronze_root: str) -> DataFrame:
    """Upsert a new version of the zone CSV into the Bronze lookup and show the changes."""
    merged = upsert(
        Bronze(spark, bronze_root), parse_by_header(read_zone_lines(spark, zones))
    )
    return merged.filter("status <> 'unchanged'").orderBy("locationid")


@command("zone-history")
def date_zones(
    spark: SparkSession, zones: str, effective: date, bronze_root: str, silver_root: str
) -> DataFrame:
    """Add a version to the zone history, enrich clean trips with point-in-time labels and show the changes."""
    bronze_layer = Bronze(spark, bronze_root)
    history = ZoneHistory(spark, silver_root)
    history.begin(bronze_layer.zones())
    history.add_edition(parse_by_header(read_zone_lines(spark, zones)), effective)
    history.write_trips(bronze_layer.trips())
    versions = history.versions()
    return versions.filter(versions.valid_from == effective).orderBy("locationid")


@command("release")
def release_files(spark: SparkSession, bronze_root: str, silver_root: str) -> DataFrame:
    """Check each monthly Bronze file against the default quality thresholds and release or hold the entire file."""
    bronze_layer = Bronze(spark, bronze_root)
    return (
        ReleaseGate(spark, silver_root)
        .admit(bronze_layer.trips(), bronze_layer.zones())
        .orderBy("file_month", "rule")
    )


@command("star")
def load_star(spark: SparkSession, bronze_root: str, gold_root: str) -> int:
    """Load the monthly files in Bronze into the fact and dimension tables."""
    bronze_layer = Bronze(spark, bronze_root)
    return StarSchema(spark, gold_root).load(
        bronze_layer.trips(), bronze_layer.zones(), bronze_layer.dictionary()
    )


@command("quarantine")
def quarantine_rejects(spark: SparkSession, bronze_root: str, silver_root: str) -> int:
    """Write valid and rejected Bronze trips separately, recording the rejection reasons."""
    return sum(
        output.rows
        for output in silver.quarantine(Bronze(spark, bronze_root).trips(), silver_root)
    )


@command("audit")
def audit_load(spark: SparkSession, bronze_root: str, target: str) -> DataFrame:
    """Compute reconciliation counts for the Bronze trips and append them to an audit table."""
    bronze_layer = Bronze(spark, bronze_root)
    return audit.audit(
        bronze_layer.trips(), bronze_layer.zones(), bronze_layer.dictionary(), target
    ).orderBy("file_month")


@command("correct")
def merge_corrections(
    spark: SparkSession,
    source: str,
    silver_root: str,
    trips: str | None = None,
    grain: str = "month",
    fold: bool = False,
) -> int:
    """Merge vendor corrections into the trips table, reloading it first if --trips is given."""
    table = CorrectedTrips(spark, silver_root, grain)
    if trips:
        table.load(read_parquet(spark, trips))
    merged_count = table.merge(read_parquet(spark, source))
    return table.fold() if fold else merged_count


@command("correct-lake")
def correct_all_layers(
    spark: SparkSession, source: str, root: str, ingest_date: date | None = None
) -> DataFrame:
    """Apply vendor corrections to Silver and propagate them to the Gold marts."""
    return correct_lake(
        spark, root, read_parquet(spark, source), ingest_date or date.today()
    )


@command("by-pickup-date")
def lay_out_silver(spark: SparkSession, silver_root: str) -> int:
    """Write a copy of Silver partitioned by pickup date."""
    return silver.write_by_pickup_date(
        silver.read_trips(spark, silver_root), silver_root
    ).rows


@command("merge-daily")
def merge_daily(
    spark: SparkSession, trips: str, gold_root: str, file_month: str = FROM_PATH
) -> DataFrame:
    """Merge new monthly files into the daily zone mart and show the months applied."""
    applied_months = gold.merge_new_files(
        read_parquet_merged_schema(spark, trips, file_month), gold_root
    )
    return spark.createDataFrame(
        [[month] for month in applied_months], "file_month string"
    )


@command("publish")
def publish_tables(
    spark: SparkSession, bronze_root: str, silver_root: str, target: str, database: str
) -> DataFrame:
    """Publish the monthly zone mart and the zone lookup as tables in the session catalog."""
    tables = gold.monthly_tables(
        silver.read_trips(spark, silver_root), Bronze(spark, bronze_root).zones()
    )
    gold.publish(spark, tables, target, database)
    return spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})


@command("stream-bronze")
def stream_bronze(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    ingest_date: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each incoming trip file into Bronze exactly once."""
    return layers.start_bronze(
        read_landing(spark, landing), bronze_root, ingest_date, every
    )


@command("stream-silver")
def stream_silver(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    silver_root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Clean incoming trips, enrich them from the Bronze lookups and append them to Silver."""
    lookups = Bronze(spark, bronze_root)
    return layers.start_silver(
        read_landing(spark, landing),
        lookups.zones(),
        lookups.dictionary(),
        silver_root,
        every,
    )


@command("stream-dedup")
def stream_dedup(
    spark: SparkSession, landing: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming records, keeping the first occurrence of each."""
    return dedup.start_dedup(read_landing(spark, landing), root, every=every)


@command("stream-hourly")
def stream_hourly(
    spark: SparkSession, landing: str, gold_root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly trip counts and revenue per pickup zone."""
    return marts.start_zone_hourly(read_landing(spark, landing), gold_root, every)


@command("stream-close")
def stream_close(
    spark: SparkSession,
    landing: str,
    gold_root: str,
    file_month: str = FROM_PATH,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate incoming trips into daily totals, separating late records that miss their file's cutoff."""
    return marts.start_daily_close(
        with_file_month(read_landing(spark, landing), file_month),
        gold_root,
        every=every,
    )


@command("stream-corrections")
def stream_corrections(
    spark: SparkSession,
    landing: str,
    trips: str,
    gold_root: str,
    grain: str = "month",
    every: str | None = None,
) -> StreamingQuery:
    """Update daily revenue from a stream of corrections that may arrive out of order."""
    corrections = read_landing(spark, landing, CORRECTION_SCHEMA)
    return start_corrections(
        corrections, read_parquet(spark, trips), gold_root, grain, every
    )


@command("runs")
def list_runs(spark: SparkSession, root: str) -> DataFrame:
    """Show the stage runs recorded under a root directory, newest first."""
    return read_runs(spark, root).orderBy("started_at", ascending=False)


@command("logs")
def summarise_logs(spark: SparkSession, source: str) -> DataFrame:
    """Summarise log files as one row per run, newest first."""
    lines = read_lines(spark, source).withColumnRenamed("file_name", "log_file")
    return summarise_runs(lines).orderBy("started_at", ascending=False)


@command("query")
def run_query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> int | DataFrame:
    """Run a named query on a directory of raw tables and show the result or write it to --target."""
    query = named_queries()[name]
    if target is None:
        return query(spark, data_dir)
    files.require_disjoint_paths(spark, data_dir, target)
    return sinks.replace(query(spark, data_dir), target).rows


@command("report")
def run_report(
    spark: SparkSession,
    name: str,
    root: str,
    target: str | None = None,
    airport_labels: Sequence[str] = AIRPORT_LABELS,
) -> int | DataFrame:
    """Run a named query on the lake's stored layers and show the result or write it to --target."""
    for layer in ("bronze", "silver") if target else ():
        files.require_disjoint_paths(spark, f"{root}/{layer}", target)
    report = run_on_lake(spark, name, root, airport_labels=airport_labels)
    return sinks.replace(report, target).rows if target else report

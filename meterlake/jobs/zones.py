"""Zone lookup maintenance: validate a new edition and upsert it into the current lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.jobs.bronze import Bronze
from meterlake.operators.lookups import require_unique
from meterlake.sources import sinks
from meterlake.sources.run_record import RunRecord
from meterlake.sources.schemas import ZONE_LABELS


def upsert_zones(zones: DataFrame, edition: DataFrame) -> DataFrame:
    """Merge a parsed edition into the lookup, using its last line for each id, and return one row per id.

    ``status`` is 'inserted', 'updated', 'unchanged' or 'retired'. Retired zones keep their labels
    because historical trips still reference them.
    """
    labels = F.struct(*ZONE_LABELS)
    old = F.col("old")
    new = F.col("new")
    with_id = edition.filter(F.isnotnull("locationid"))
    latest = with_id.groupBy("locationid").agg(F.max_by(labels, "line_no").alias("new"))
    status = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retired")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        zones.select("locationid", labels.alias("old"))
        .join(latest, "locationid", "full")
        .select(
            "locationid", F.coalesce(new, old).alias("labels"), status.alias("status")
        )
        .select("locationid", "labels.*", "status")
    )


def upsert(bronze: Bronze, edition: DataFrame) -> DataFrame:
    """Upsert a new edition into the stored lookup, and return the merged rows with their ``status``.

    The merged rows are first staged and validated under ``zone_editions``, and are retained there. An invalid
    merge is never published, and the lookup can be restored from the staged copy if its rewrite is interrupted.
    """
    record = RunRecord(bronze.spark, bronze.root, "zones")
    with record.stage("upsert") as stage:
        history_path = f"{bronze.root}/zone_editions/run_id={record.run_id}"
        merged = sinks.replace(
            upsert_zones(bronze.zones(), edition), history_path
        ).read()
        require_unique(merged, "locationid", "zone ids are")
        stage.rows = bronze.land_zones(merged.drop("status"))
    return merged

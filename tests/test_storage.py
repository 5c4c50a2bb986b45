"""Tests for row-preserving file rewrites: recompression, the codec audit and compaction."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterlake.errors import LakeError, ReconciliationError, SchemaError
from meterlake.jobs.compaction import compact
from meterlake.jobs.recode import recode
from meterlake.operators.layouts import compare_copy
from meterlake.sources import files, sinks
from meterlake.sources.footers import summarise_codec_usage
from meterlake.sources.schemas import TRIP_SCHEMA
from tests.builders import (
    NAN,
    Stop,
    make_arrow_table,
    get_data_file_mtimes,
    stop,
    make_trip,
    make_trips_df,
    write_trips,
)
from tests.comparison import assert_rows

TRIPS = [
    make_trip(),
    make_trip(),
    make_trip("2025-03-09 02:30", total_amount=NAN),
    make_trip(None, store_and_fwd_flag=" é"),
]
SPLINTERED = "year=2026/month=05/day=10"
COMPACT = "year=2026/month=05/day=11"


def tamper_with_writes(monkeypatch, transform):
    original_replace = sinks.replace
    monkeypatch.setattr(
        sinks,
        "replace",
        lambda df, *args, **kwargs: original_replace(transform(df), *args, **kwargs),
    )


@pytest.fixture
def delivery(tmp_path):
    return write_trips(tmp_path / "trips.parquet", TRIPS)


@pytest.fixture
def dataset(tmp_path):
    for file_index in range(12):
        write_trips(tmp_path / "trips" / SPLINTERED / f"{file_index}.parquet", TRIPS)
    write_trips(tmp_path / "trips" / COMPACT / "only.parquet", TRIPS)
    return str(tmp_path / "trips")


@pytest.mark.parametrize("codec", ["snappy", "gzip", "uncompressed"])
def test_recode_preserves_rows_and_writes_statistics(spark, tmp_path, delivery, codec):
    original_bytes = Path(delivery).read_bytes()
    result = recode(spark, delivery, str(tmp_path / "new folder/100%"), codec)

    assert_rows(result.copy, map(dict.values, TRIPS))
    assert (result.rows, result.codecs) == (
        4,
        dict.fromkeys(TRIP_SCHEMA.names, codec.upper()),
    )
    assert Path(delivery).read_bytes() == original_bytes
    (output_file,) = get_data_file_mtimes(tmp_path / "new folder")
    assert pq.read_schema(output_file).equals(pq.read_schema(delivery))
    assert pq.read_metadata(output_file).row_group(0).column(1).statistics.has_min_max


def test_recode_preserves_column_missing_from_some_files(spark, tmp_path):
    write_trips(tmp_path / "raw/2025.parquet", [make_trip(cbd_congestion_fee=0.75)])
    pq.write_table(
        make_arrow_table([make_trip()]).drop_columns("cbd_congestion_fee"),
        tmp_path / "raw/2024.parquet",
    )
    result = recode(spark, str(tmp_path / "raw"), str(tmp_path / "copy"))
    assert_rows(result.copy.select("cbd_congestion_fee"), [(0.75,), (None,)])


def test_recode_fails_before_writing_if_input_is_missing_or_overlaps_output(
    spark, tmp_path, delivery
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        recode(spark, str(tmp_path / "absent.parquet"), str(tmp_path / "copy"))
    with pytest.raises(ValueError, match="overlaps"):
        recode(spark, delivery, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["trips.parquet"]


@pytest.mark.parametrize(
    ("change", "error"),
    [
        (lambda df: df.distinct(), ReconciliationError),
        (lambda df: df.drop("extra"), SchemaError),
    ],
)
def test_recode_fails_if_output_differs_from_source(
    spark, tmp_path, monkeypatch, delivery, change, error
):
    tamper_with_writes(monkeypatch, change)
    with pytest.raises(error):
        recode(spark, delivery, str(tmp_path / "copy"))


def test_compare_copy_reports_changed_columns(spark):
    source_df = make_trips_df(spark, TRIPS)
    changes = {
        "vendorid": F.col("vendorid").cast("bigint"),
        "fare_amount": F.col("fare_amount") + 0.01,
    }
    mismatches_df = compare_copy(
        source_df, source_df.withColumns(changes).drop("extra").repartition(3)
    ).filter("NOT same")
    assert {row.column_name for row in mismatches_df.collect()} == {
        "vendorid",
        "fare_amount",
        "extra",
    }


def test_codec_audit_reads_every_row_group_and_ignores_file_names(spark, tmp_path):
    mixed_codecs = dict.fromkeys(TRIP_SCHEMA.names, "snappy") | {"extra": "zstd"}
    write_trips(tmp_path / "a/part.snappy.parquet", TRIPS, row_group_size=1)
    write_trips(tmp_path / "b/part.zstd.parquet", TRIPS[:3], compression=mixed_codecs)
    write_trips(tmp_path / "empty.parquet", [], compression="gzip")

    usage_df = summarise_codec_usage(spark, str(tmp_path)).filter(
        "column_name IN ('extra', 'vendorid') AND compressed_bytes > 0"
    )
    expected = [
        ("extra", "ZSTD", 7, 2, 5),
        ("vendorid", "ZSTD", 4, 1, 4),
        ("vendorid", "SNAPPY", 3, 1, 1),
    ]
    assert_rows(usage_df.drop("compressed_bytes"), expected)


@pytest.mark.parametrize(("max_files", "files_after"), [(None, 1), (2, 2)])
def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, dataset, max_files, files_after
):
    original_table = spark.read.parquet(dataset).toArrow()
    untouched_mtimes = get_data_file_mtimes(f"{dataset}/{COMPACT}")
    (report,) = compact(spark, dataset, max_files)

    assert report[:3] == (SPLINTERED, 48, 12) and report.files_after <= files_after
    assert Counter(path.parent.name for path in get_data_file_mtimes(dataset)) == {
        "day=10": report.files_after,
        "day=11": 1,
    }
    assert get_data_file_mtimes(f"{dataset}/{COMPACT}") == untouched_mtimes
    assert_rows(
        spark.read.parquet(dataset), map(dict.values, original_table.to_pylist())
    )
    assert compact(spark, dataset, max_files) == []


def test_compaction_keeps_original_files_if_reconciliation_fails(
    spark, monkeypatch, dataset
):
    mtimes_before = get_data_file_mtimes(dataset)
    tamper_with_writes(monkeypatch, lambda df: df.distinct())
    with pytest.raises(ReconciliationError):
        compact(spark, dataset)
    assert get_data_file_mtimes(dataset) == mtimes_before


def test_compaction_interrupted_between_renames_recovers_on_next_run(
    spark, monkeypatch, dataset
):
    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            files,
            "move",
            lambda *args: (
                stop(original_move(*args))
                if "/old/" in args[-1]
                else original_move(*args)
            ),
        )
        files.mark_complete(spark, dataset)
        compact(spark, dataset)
    files.mark_complete(spark, dataset)
    with pytest.raises(LakeError, match="stopped halfway"):
        files.require_complete(spark, dataset)
    compact(spark, dataset)
    files.require_complete(spark, dataset)
    assert (
        spark.read.parquet(dataset).count(),
        len(get_data_file_mtimes(dataset)),
    ) == (52, 2)


def test_compaction_rejects_unpartitioned_dataset(spark, dataset):
    with pytest.raises(LakeError, match="no partition folders"):
        compact(spark, f"{dataset}/{SPLINTERED}")

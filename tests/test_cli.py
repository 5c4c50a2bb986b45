"""End-to-end CLI tests that invoke commands as a scheduler would."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from meterlake import cli
from meterlake.commands import COMMANDS, summarise_logs
from meterlake.errors import IncompleteDatasetError
from meterlake.jobs import silver
from meterlake.sources.schemas import CORRECTION_SCHEMA
from meterlake.streaming.marts import daily_close
from tests.builders import (
    ZONES,
    make_correction,
    make_trip,
    write_trips,
    write_zone_csv,
)
from tests.comparison import assert_rows
from tests.odd_tables import VALID_CSV_LINE

TRIPS = [
    make_trip(),
    make_trip(pulocationid=3, payment_type=0, total_amount=50.0),
    make_trip(trip_distance=0.0),
]

# Published trip files use mixed case for some column names and have no file_month column.
SOURCE_COLUMN_NAMES = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
    "airport_fee": "Airport_fee",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the captured stdout and stderr."""

    def run_cli(command_line: str) -> str:
        argv = [
            arg.replace("@", f"{tmp_path}/")
            for arg in f"{command_line} --log-file @logs/job.log".split()
        ]
        cli.run_command(spark, cli.parse_args(argv))
        return "".join(capsys.readouterr())

    write_zone_csv(tmp_path / "zones.csv")
    write_trips(tmp_path / "landing/trips.parquet", TRIPS)
    write_trips(
        tmp_path / "fixes/1.parquet",
        [make_correction(1, "2025-03-01", make_trip(), True)],
        CORRECTION_SCHEMA,
    )
    return run_cli


def test_maintenance_commands_succeed_after_full_pipeline_run(tmp_path, run):
    (tmp_path / "export.csv").write_text(VALID_CSV_LINE)
    write_zone_csv(tmp_path / "edition.csv", ZONES[1:])
    write_zone_csv(tmp_path / "renamed.csv", [(1, "Harbour", "New Docks", "Core Zone")])
    bronze_args = "--bronze-root @lake/bronze"
    layer_args = "--bronze-root @lake/bronze --silver-root @lake/silver"
    expected_outputs = {
        "run --trips @landing --zones @zones.csv --root @lake": "gold_profitability",
        "runs --root @lake": "reconcile",
        f"silver {bronze_args} --silver-root @by_day --incremental": "Rows processed: 2",
        f"quarantine {layer_args}": "Rows processed: 3",
        f"audit {bronze_args} --target @audit": "|2025-01-01|3 ",
        "by-pickup-date --silver-root @lake/silver": "Rows processed: 2",
        "compact --target @lake/bronze/trips": "Rows processed: 0",
        "correct --source @fixes --silver-root @lake/silver --trips @landing": "Rows processed: 1",
        "correct --source @fixes --silver-root @lake/silver --fold": "Rows processed: 1",
        "correct-lake --source @fixes --root @lake": "|silver_trips      |1 ",
        "report --name gold_borough --root @lake --target @lake/gold/corrected": "Rows processed: 1",
        f"release {layer_args}": "|not_clean ",
        f"star {bronze_args} --gold-root @lake/gold": "Rows processed: 2",
        f"zone-history --zones @renamed.csv --effective 2025-03-01 {layer_args}": "|New Docks",
        "merge-daily --trips @landing --gold-root @lake/gold": "|2025-01-01|",
        f"backfill-csv --source @export.csv {bronze_args}": "Rows processed: 1",
        f"backfill-archive --trips @landing --archive @landing {bronze_args}": "Rows processed: 6",
        "report --name gold_monthly_history --root @lake --target @history": "Rows processed: 3",
        f"update-zones --zones @edition.csv {bronze_args}": "retired",
        "profile --source @zones.csv": "|LocationID |4 ",
    }
    for command_line, expected in expected_outputs.items():
        assert expected in run(command_line), command_line


def test_stream_commands_process_available_data_and_exit(tmp_path, run):
    run("bronze --trips @landing --zones @zones.csv --bronze-root @lookups")
    for command_line in (
        "stream-bronze --landing @landing --bronze-root @out",
        "stream-silver --landing @landing --bronze-root @lookups --silver-root @out",
        "stream-dedup --landing @landing --root @out",
        "stream-hourly --landing @landing --gold-root @out",
        "stream-close --landing @landing --gold-root @out",
        "stream-corrections --landing @fixes --trips @landing --gold-root @out",
    ):
        assert "RUN END OK" in run(command_line)
    assert len(list(tmp_path.glob("out/checkpoints/*/commits/0"))) == 6


def test_query_command_prints_or_writes_result(spark, tmp_path, odd_dir, run):
    archive_row_count = pq.read_metadata(f"{odd_dir}/trips_archive.parquet").num_rows
    assert f"|trips_archive  |{archive_row_count} " in run(
        f"query --name dataset_shape --data-dir {odd_dir}"
    )
    run(f"query --name dataset_shape --data-dir {odd_dir} --target @shapes")
    assert spark.read.parquet(f"{tmp_path}/shapes").count() == 4


def test_failure_propagates_and_log_summary_reports_each_run(spark, tmp_path, run):
    run("recode --source @landing --target @copy")
    with pytest.raises(IncompleteDatasetError):
        run("silver --bronze-root @absent --silver-root @silver")
    runs_df = summarise_logs(spark, f"{tmp_path}/logs").select(
        "status", "rows_processed"
    )
    assert_rows(runs_df, [("succeeded", 3), ("failed", None)])


@pytest.mark.parametrize("command", COMMANDS)
def test_commands_require_explicit_paths(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.parse_args([command])
    assert "required" in capsys.readouterr().err

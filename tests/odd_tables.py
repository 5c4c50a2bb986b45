"""Generate a full set of raw tables containing edge-case values that commonly break queries.

All data is synthetic, and the malformed CSV and log lines are intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.sources.dictionary import STANDARD_CODES
from meterlake.sources.schemas import (
    CHARGES,
    CORRECTION_SCHEMA,
    DICTIONARY_SCHEMA,
    ROUTE,
)
from tests.builders import (
    APR,
    FEB,
    INF,
    JAN,
    NAN,
    ZONES,
    make_arrow_table,
    make_correction,
    make_trip,
)

EDGE_CASE_NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -7.5,
    0.001,
    100.0,
    199.999,
    200.0,
    500.0,
    1e7,
]
EDGE_CASE_ZONE_IDS = [None, 0, -1, 5, 6, 999, 2**63 - 1]
EDGE_CASE_MINUTES = [None, -5, 0, 0.999, 1, 180, 180.0001, 4000]
EDGE_CASE_PICKUPS = [
    None,
    "0001-01-08 00:00",
    "1582-10-10 12:00",
    "1969-12-31 23:59:59.5",
    "2024-12-30 00:00",
    "2024-12-29 23:59:59.999999",
    "2025-01-31 23:55",
    "2025-02-01 00:00",
    "2025-03-09 01:55",
    "2025-03-09 02:30",
    "2025-11-02 01:30",
    "9999-12-20 23:00",
]
EDGE_CASE_PAYMENT_TEXTS = [
    "1",
    " 1 ",
    "01",
    "1.0",
    "CARD",
    "",
    None,
    "-1",
    "1\n",
    "\t2",
    "9" * 18,
    "9" * 19,
]
FILE_MONTHS = [date.min, date(2024, 12, 1), JAN, FEB, date(2025, 2, 14), APR]

ZONE_LINES = [
    '7,"A header","that looks","like a zone"',
    '1,"Harbour","Old Docks","Core Zone"',
    '2,"Harbour","Fish Market","Core Zone"',
    '2,"Uplands","Fish, ""fresh"" Market ","Core Zone"',
    '"3","Uplands","Airfield"',
    '5,"",,"Outer Zone",surplus,fields',
    "006, padded ,N/A,null",
    '8,"Île","Ménil\\","Outer Zone"',
    ',"No id","Nowhere","N/A"',
    '-1,"Signed","Id","N/A"',
    ' 9,"Padded","Id","N/A"',
    '1234567890123456789,"Overlong","Id","N/A"',
    "#10,Not,A,Comment",
    "11",
    ",,,",
    "   ",
    "",
    None,
]

VALID_CSV_LINE = "1,2024-09-01 08:00:00,2024-09-01 08:10:00,1,2.5,1,2,1,10,2.00,12.0"
EDGE_CASE_CSV_VALUES = [
    "",
    " 1",
    "+1",
    "-0",
    "007",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "two",
    "1,5",
    "١",
    "1234567890",
    "-3.25",
]
EDGE_CASE_CSV_TIMES = [
    "2024-02-29 23:59:59",
    "2023-02-29 00:00:00",
    "2024-03-10 02:30:00",
    "2024-09-31 00:00:00",
    "2024-09-01 24:00:00",
    "2024-09-01T08:00:00",
    "2024-09-01",
]

LOG_MESSAGES = [
    *["INFO - RUN START"] * 3,
    *["INFO - RUN END OK"] * 3,
    "INFO - Rows processed: 12",
    "INFO - Rows processed: 000345",
    "INFO - Rows processed: 1234567890123456789",
    "INFO - Rows processed: many",
    "ERROR - disk full - giving up",
    "WARNING - RUN START",
    "INFO - RUN START ",
    "INFO - RUN START\n",
    "INFO - run end ok",
    "Error - not a level",
    "INFO - ",
]


def write(output_dir: Path, empty: bool = False) -> str:
    """Write the tables to ``output_dir`` as Parquet. If ``empty`` is set, write only their schemas."""
    rng = random.Random(7)
    trips = _trips(rng, 900)
    tables = {
        "trips": make_arrow_table(trips),
        "trips_archive": _make_archive(rng),
        "trip_corrections": make_arrow_table(
            _make_corrections(rng, trips), CORRECTION_SCHEMA
        ),
        "trip_csv_lines": _make_csv_lines(),
        "zones": _make_zones(),
        "zone_csv_lines": pa.table(
            {"line_no": range(10, 10 + len(ZONE_LINES)), "line": ZONE_LINES}
        )[::-1],
        "data_dictionary": _make_dictionary(),
        "run_log": _make_run_log(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table[:0] if empty else table,
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(output_dir)


def _trips(rng: random.Random, count: int) -> list[dict]:
    def maybe_inject_edge_case(edge_cases: list, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def make_random_trip() -> dict:
        pickup_time = datetime(2025, 1, 6) + timedelta(
            weeks=rng.randrange(16), minutes=5 * rng.randrange(400)
        )
        return make_trip(
            maybe_inject_edge_case(EDGE_CASE_PICKUPS, pickup_time),
            maybe_inject_edge_case(EDGE_CASE_MINUTES, 5 * rng.randint(1, 12)),
            vendorid=maybe_inject_edge_case([None, 9], rng.randint(1, 2)),
            passenger_count=maybe_inject_edge_case(
                EDGE_CASE_NUMBERS, rng.randint(0, 4)
            ),
            trip_distance=maybe_inject_edge_case(
                EDGE_CASE_NUMBERS, rng.randint(1, 40) / 4
            ),
            ratecodeid=maybe_inject_edge_case([None, 2, 88, 2**32 + 1], 1),
            store_and_fwd_flag=maybe_inject_edge_case(
                [None, "", "Y", "y", " Y ", "\tY", "n"], "N"
            ),
            payment_type=maybe_inject_edge_case(
                [None, 0, 5, 6, 2**32 + 1], rng.randint(1, 2)
            ),
            total_amount=maybe_inject_edge_case(
                EDGE_CASE_NUMBERS, rng.randint(30, 42) / 4
            ),
            file_month=rng.choice(FILE_MONTHS),
            **{
                zone_column: maybe_inject_edge_case(
                    EDGE_CASE_ZONE_IDS, rng.randint(1, 4)
                )
                for zone_column in ROUTE
            },
            **{
                charge: maybe_inject_edge_case([*EDGE_CASE_NUMBERS, *[1.5] * 20], 1.0)
                for charge in CHARGES
            },
        )

    trips = [make_random_trip() for _ in range(count)]
    reversals = [
        row | {"total_amount": -row["total_amount"]}
        for row in trips[:60]
        if row["total_amount"]
    ]
    rebilled = [row | {"tip_amount": 3.0} for row in trips[40:80]]
    duplicates = [
        row | {"file_month": rng.choice(FILE_MONTHS)}
        for row in rng.choices(trips[:100] + reversals, k=150)
    ]
    return trips + reversals + rebilled + duplicates


def _make_corrections(rng: random.Random, trips: list[dict]) -> list[dict]:
    total_amounts = [25.0, 30.0, 0.0, None, NAN]
    corrections = [
        make_correction(
            correction_id,
            f"2025-03-09 0{rng.randint(1, 3)}:30",
            row
            | {
                "total_amount": rng.choice(total_amounts),
                "payment_type": rng.choice([1, None]),
            },
            withdrawn=rng.random() < 0.2,
        )
        for correction_id, row in enumerate(
            rng.choices(trips[:120] + _trips(rng, 20), k=200)
        )
    ]
    return rng.sample(corrections + corrections[:20], k=220)


def _make_archive(rng: random.Random) -> pa.Table:
    table = make_arrow_table(_trips(rng, 100)).drop_columns("cbd_congestion_fee")
    retyped_columns = {
        "vendorid": ([1, None, 2**40], pa.int64()),
        "passenger_count": ([0, 3, None], pa.int32()),
        "ratecodeid": (
            [1.0, -2.0, 1.5, NAN, INF, None, 2.0**62, 2.0**63, -(2.0**63)],
            pa.float64(),
        ),
        "payment_type": (EDGE_CASE_PAYMENT_TEXTS, pa.string()),
    }
    for name, (values, data_type) in retyped_columns.items():
        column = pa.array(rng.choices(values, k=len(table)), data_type)
        table = table.set_column(table.column_names.index(name), name, column)
    notes = pa.array(rng.choices([None, "", "two\nlines" * 500], k=len(table)))
    return table.add_column(table.num_columns - 1, "meter_note", notes)


def _make_csv_lines() -> pa.Table:
    fields = VALID_CSV_LINE.split(",")
    lines = [
        "VENDORID,pickup",
        "vendorid",
        VALID_CSV_LINE,
        VALID_CSV_LINE,
        VALID_CSV_LINE * 300,
        "," * 10,
        " ",
        "",
        None,
    ]
    for position in range(len(fields)):
        edge_cases = EDGE_CASE_CSV_VALUES + EDGE_CASE_CSV_TIMES
        lines += [
            ",".join([*fields[:position], value, *fields[position + 1 :]])
            for value in edge_cases
        ]
    file_names = [f"export-{i % 2}.csv" for i in range(len(lines))]
    return pa.table(
        {"line_id": range(len(lines)), "file_name": file_names, "line": lines}
    )


def _make_zones() -> pa.Table:
    edge_case_zones = [
        (5, "harbour ", "Old Docks", "Airport Zone"),
        (6, None, None, None),
        (50, "Marsh", "Unvisited", None),
    ]
    return pa.table(
        list(zip(*ZONES, *edge_case_zones)),
        names=["locationid", "borough", "zone", "service_zone"],
    )


def _make_dictionary() -> pa.Table:
    entries = [
        (category, *entry)
        for category, codes in STANDARD_CODES.items()
        for entry in codes.items()
    ]
    entries += [
        ("PAYMENT_TYPE", 0, "Another category"),
        ("vendorid", 9, " Another category "),
    ]
    return make_arrow_table(
        (dict(zip(DICTIONARY_SCHEMA.names, entry)) for entry in entries),
        DICTIONARY_SCHEMA,
    )


def _make_run_log(rng: random.Random) -> pa.Table:
    def make_log_line(line_number: int) -> str | None:
        timestamp = f"{datetime(2025, 3, 8, 22) + timedelta(minutes=line_number)},{line_number:03d}"
        malformed_lines = [
            None,
            "",
            "  at a trace line",
            timestamp,
            "2025-02-30 00:00:00,000 - INFO - RUN START",
        ]
        return (
            rng.choice(malformed_lines)
            if rng.random() < 0.1
            else f"{timestamp} - {rng.choice(LOG_MESSAGES)}"
        )

    line_numbers = rng.sample(range(500), k=500)
    columns = {
        "line_id": [(line_number - 100) * 10_000 for line_number in line_numbers],
        "log_file": rng.choices(
            ["north.log", "south.log", "South.log"], k=len(line_numbers)
        ),
        "line": [make_log_line(line_number) for line_number in line_numbers],
    }
    return pa.table(columns)

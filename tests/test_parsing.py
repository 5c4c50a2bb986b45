"""Tests for strict string parsing."""

from __future__ import annotations

import calendar
import random
from itertools import product

from pyspark.sql import functions as F

from meterlake.functions.parsing import TIME_PATTERN, full_match, parse_id
from tests.builders import make_df
from tests.comparison import assert_rows


def test_time_pattern_matches_only_valid_timestamps(spark):
    def is_valid_date(year, month, day):
        return (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )

    dates = [
        *product([0, 2024, 2025], range(14), range(33)),
        *((year, 2, 29) for year in range(2500)),
    ]
    expected = [
        ("{:04d}-{:02d}-{:02d} 23:59:59".format(*parts), is_valid_date(*parts))
        for parts in dates
    ]
    invalid_times = ["24:00:00", "00:60:00", "00:00:60", "0:00:00", "00:00:00\n"]
    expected += [(f"2025-01-01 {time}", False) for time in invalid_times]
    input_df = make_df(spark, "text string", expected)
    assert_rows(
        input_df.select("text", full_match(F.col("text"), TIME_PATTERN)), expected
    )


def test_parse_id_accepts_only_ascii_digits(spark):
    invalid_ids = ["", " 1", "+1", "-1", "1.0", "1\n", "١", "9" * 19, None]
    expected = [
        ("007", 7),
        ("9" * 18, 10**18 - 1),
        *((text, None) for text in invalid_ids),
    ]
    assert_rows(
        make_df(spark, "text string", expected).select("text", parse_id(F.col("text"))),
        expected,
    )

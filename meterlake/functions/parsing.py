"""Strict string parsing that rejects the signs, padding and partial dates Spark's casts accept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a 64-bit integer.
ID_PATTERN = "[0-9]{1,18}"

# Match only valid 'YYYY-MM-DD HH:MM:SS' timestamps. Encoding the calendar rules in the regex avoids
# failed casts, which are costly because try_cast throws and catches an exception for each invalid row.
_NON_LEAP_MONTH_DAY = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = f"(?!0000)[0-9]{{4}}-(?:{_NON_LEAP_MONTH_DAY})|(?:{_LEAP_YEAR})-02-29"
TIME_PATTERN = f"(?:{_DATE}) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def full_match(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return F.when(full_match(text, ID_PATTERN), text.cast("bigint"))

"""Format and parser for the job logs written by the CLI."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.parsing import TIME_PATTERN

LOG_FORMAT = "%(asctime)s - %(levelname)s - %(message)s"

# Messages that record a run's start, row count and successful end.
START_MESSAGE = "RUN START"
ROWS_MESSAGE = "Rows processed: "
END_MESSAGE = "RUN END OK"

_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS,mmm")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse 'time - LEVEL - message' lines into ``stamp``, ``level`` and ``message``, dropping other lines."""
    valid_lines = lines.filter(
        F.col("line").rlike(rf"\A{TIME_PATTERN},[0-9]{{3}} - [A-Z]+ - ")
    )
    level_and_message = F.substr("line", F.lit(_TIMESTAMP_LENGTH + len(" - ") + 1))
    return (
        valid_lines.withColumns(
            {
                "stamp": F.substring("line", 1, _TIMESTAMP_LENGTH),
                "line": level_and_message,
            }
        )
        .withColumn("level", F.substring_index("line", " ", 1))
        .withColumn("message", F.substr("line", F.length("level") + len(" - ") + 1))
        .drop("line")
    )

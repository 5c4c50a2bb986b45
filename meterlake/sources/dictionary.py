"""The code dictionary: a long-format lookup table of payment, rate and vendor code labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import SchemaError
from meterlake.sources.readers import read_parquet
from meterlake.sources.schemas import DICTIONARY_SCHEMA

# Maps each trip code column to its dictionary category.
CATEGORIES = {
    "payment_type": "payment_type",
    "ratecodeid": "RatecodeID",
    "vendorid": "VendorID",
}

# Payment type and rate codes that reports reference directly.
CARD, CASH, UNKNOWN_PAYMENT = 1, 2, 5
METERED_RATE = 1

# Default payment, rate and vendor codes, used when a load provides no dictionary.
STANDARD_CODES = {
    "payment_type": {
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
    "RatecodeID": {
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
    },
    "VendorID": {
        1: "Creative Mobile Technologies, LLC",
        2: "VeriFone Inc.",
    },
}


def build_standard_dictionary(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_CODES`` as a DataFrame."""
    entries = [
        (category, *entry)
        for category, codes in STANDARD_CODES.items()
        for entry in codes.items()
    ]
    return spark.createDataFrame(entries, DICTIONARY_SCHEMA)


def read_dictionary(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the Parquet dictionary at ``path``, or return the standard one if no path is given."""
    return read_parquet(spark, path) if path else build_standard_dictionary(spark)


def conform_dictionary(entries: DataFrame) -> DataFrame:
    """Validate and cast entries to the declared schema: string category, integer code, string label, no nulls."""
    actual_columns = {name.lower() for name in entries.columns}
    missing_columns = [
        name for name in DICTIONARY_SCHEMA.names if name not in actual_columns
    ]
    if missing_columns:
        raise SchemaError(f"the code dictionary lacks the columns {missing_columns}")
    is_integer_code = F.col("code").try_cast("int") == F.col("code").try_cast("double")
    is_valid = F.isnotnull("category") & F.isnotnull("description") & is_integer_code
    invalid_row = entries.filter(~is_valid.eqNullSafe(True)).first()
    if invalid_row:
        raise SchemaError(
            f"code dictionary entry does not fit its schema: {invalid_row.asDict()}"
        )
    return entries.select(
        *(
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in DICTIONARY_SCHEMA
        )
    )


def get_code_labels(dictionary: DataFrame, code_column: str) -> DataFrame:
    """Return the ``code`` and ``description`` lookup for one trip code column."""
    return dictionary.filter(F.col("category") == CATEGORIES[code_column]).select(
        "code", "description"
    )

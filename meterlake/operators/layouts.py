"""Handle schema drift: compare and unify deliveries with different columns and types."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import zip_longest
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from meterlake.functions.parsing import parse_id


def schema_differences(old_schema: StructType, new_schema: StructType) -> list[str]:
    """Describe each position where two schemas differ in column name or type. Nullability is ignored."""
    old_fields, new_fields = (
        [field.simpleString() for field in schema]
        for schema in (old_schema, new_schema)
    )
    pairs = enumerate(zip_longest(old_fields, new_fields, fillvalue="nothing"), start=1)
    return [
        f"column {position}: {old} became {new}"
        for position, (old, new) in pairs
        if old != new
    ]


def compare_layouts(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each column's type and non-null count in both tables, and a ``status``. Names are case-insensitive.

    The status is 'same', 'retyped', 'added' (only in ``current``) or 'removed' (only in ``archive``).
    """
    profiles = _profile_columns(current, "current").join(
        _profile_columns(archive, "archive"), "column_name", "full"
    )
    status = (
        F.when(F.isnull("archive_type"), "added")
        .when(F.isnull("current_type"), "removed")
        .when(F.col("current_type") == F.col("archive_type"), "same")
        .otherwise("retyped")
    )
    return profiles.select(
        "column_name",
        "current_type",
        "archive_type",
        status.alias("status"),
        "current_values",
        "archive_values",
    )


def compare_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return each column's type and non-null count in both tables, and a ``same`` flag for whether it matches.

    Values are compared with an order-independent checksum, which avoids shuffling the rows.
    """
    tables = {"original": original, "copy": copy}
    original_profile, copy_profile = (
        _profile_columns(df, prefix, checksum=_checksum)
        for prefix, df in tables.items()
    )
    same = reduce(
        and_,
        (
            F.equal_null(f"original_{stat}", f"copy_{stat}")
            for stat in ("type", "values", "checksum")
        ),
    )
    return original_profile.join(copy_profile, "column_name", "full").select(
        "column_name",
        "original_type",
        "copy_type",
        "original_values",
        "copy_values",
        same.alias("same"),
    )


def union_layouts(
    layouts: Mapping[str, DataFrame], target_types: Mapping[str, DataType]
) -> DataFrame:
    """Union deliveries by column name, keeping every row and tagging it with its ``layout`` name.

    Missing columns are filled with null. Columns in ``target_types`` are cast to the given type,
    and values that cannot be cast losslessly become null.
    """
    converted = (
        df.withColumns(
            {
                field.name: _safe_cast(
                    F.col(field.name), field.dataType, target_types[field.name.lower()]
                )
                for field in df.schema
                if field.name.lower() in target_types
            }
        ).withColumn("layout", F.lit(layout))
        for layout, df in layouts.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), converted
    )
    return combined.select(
        *(name for name in combined.columns if name != "layout"), "layout"
    )


def _safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(target_type, IntegralType) and isinstance(source_type, StringType):
        value = parse_id(F.trim(value))
    elif isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        # A plain cast would truncate fractions and clamp 2**63 to 2**63 - 1.
        value = F.when((value % 1 == 0) & (value < 2.0**63), value)
    return value.try_cast(target_type)


def _profile_columns(
    df: DataFrame, prefix: str, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Return one row per column with its type, non-null count and any extra aggregates, in a single scan."""
    stats = {
        "column_name": F.lit([name.lower() for name in df.columns]),
        f"{prefix}_type": F.lit([data_type for _, data_type in df.dtypes]),
    }
    for stat, aggregate in {"values": F.count, **aggregates}.items():
        stats[f"{prefix}_{stat}"] = F.array(*map(aggregate, df.columns))
    return df.agg(*(stat.alias(name) for name, stat in stats.items())).select(
        F.inline(F.arrays_zip(*stats))
    )


def _checksum(name: str) -> Column:
    # Keep 16 bits per hash so that a 64-bit sum handles 10**14 rows without overflow.
    return F.sum(F.hash(name).bitwiseAND(0xFFFF))

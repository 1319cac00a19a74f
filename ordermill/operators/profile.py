"""Exact column statistics, computed by reading each cell of a table once."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from ordermill.entities import MONEY
from ordermill.functions.cells import decimal_places, cast_to_declared_type, is_invalid
from ordermill.session import tasks_for_rows
from ordermill.storage import ensure_materialized, materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count``, ``null_count`` and ``distinct_count`` per column.

    The table is unpivoted and counted by value. Columns of the same type share one value column,
    which keeps shuffled rows narrow and compares each value in its original type. Each task reads
    a single column, and the number of aggregation tasks scales with the total cell count.
    """
    df = ensure_materialized(df, "profiled")
    with tasks_for_rows(df.sparkSession, df.count() * len(df.columns)):
        return materialize(_count_column_values(df), "profile")


def _count_column_values(df: DataFrame) -> DataFrame:
    types = [field.dataType for field in df.schema]
    slots = {f"slot_{i}": data_type for i, data_type in enumerate(dict.fromkeys(types))}
    renamed = df.toDF(*(f"c{i}" for i in range(len(types))))
    column_dfs = []
    for i, data_type in enumerate(types):
        values = [
            col(f"c{i}") if slot_type == data_type else lit(None)
            for slot_type in slots.values()
        ]
        column_dfs.append(renamed.select(lit(i), *values).toDF("column_no", *slots))
    unpivoted = reduce(DataFrame.union, column_dfs)
    is_null = least(lit(True), *(isnull(slot) for slot in slots))
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .select("column_no", is_null, "count")
    )

    # A zero null count per column leaves the statistics unchanged and ensures that an empty table
    # still yields one row per column.
    zero_counts = df.sparkSession.range(0, len(types), 1, 1).select(
        "id", lit(True), lit(0)
    )
    return (
        value_counts.union(zero_counts)
        .toDF("column_no", "is_null", "rows")
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("is_null"), col("rows"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
        .select(
            get(lit(df.columns), col("column_no").cast("int")).alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
        )
    )


def profile_declared_types(
    df: DataFrame, declared_types: Mapping[str, str | None]
) -> DataFrame:
    """Validate the given columns of a raw table against their declared types, if any.

    Returns one row per column: ``column_name``, ``row_count``, ``null_count``, ``invalid_count``
    and ``sub_cent_count``, the number of valid prices with fractional cents.
    """

    def build_stats(name: str, value: Column, stored_type: str) -> Column:
        invalid = sub_cent = lit(False)
        if declared_types[name] == MONEY and stored_type != "string":
            sub_cent = value != F.round(value, 2)
        elif declared_types[name] not in (None, stored_type):
            invalid = is_invalid(
                value, cast_to_declared_type(value, declared_types[name])
            )
            sub_cent = (
                lit(declared_types[name] == MONEY)
                & ~invalid
                & (decimal_places(value) > 2)
            )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(value)).alias("null_count"),
            count_if(invalid).alias("invalid_count"),
            count_if(sub_cent).alias("sub_cent_count"),
        )

    columns = [
        (i, *column)
        for i, column in enumerate(df.dtypes)
        if column[0] in declared_types
    ]
    profiles = array(
        *(build_stats(name, col(f"c{i}"), dtype) for i, name, dtype in columns)
    )
    renamed = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return renamed.agg(profiles.alias("profiles")).select(inline("profiles"))

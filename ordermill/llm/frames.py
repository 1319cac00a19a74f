"""DataFrame helpers for building document keys and joining operator results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct, xxhash64


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def document_key(**extra_fields: Column) -> Column:
    """Build the composite document key. Using a struct keeps joins and grouping null-safe."""
    fields = {
        "doc_id": col("doc_id").cast("bigint"),
        "text_hash": xxhash64("text"),
    } | extra_fields
    return struct(*(field.alias(name) for name, field in fields.items()))


def unused_column_name(df: DataFrame, hint: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{hint}"
    while name in existing:
        name += "_"
    return name


def join_results(
    df: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``df`` by matching its first column to ``key``.

    Its other columns replace any columns of the same name in ``df``.
    """
    results_key, *result_cols = results.columns
    temp_col = unused_column_name(df, "key")
    keyed = df.withColumn(temp_col, key).drop(*result_cols)
    return keyed.join(
        results.withColumnRenamed(results_key, temp_col), temp_col, how
    ).drop(temp_col)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Predicate pushdown would recompute the struct for a later filter on one of its fields. Spark
    cannot push that filter past a generator, so the struct is wrapped in ``explode``.
    """
    temp_col = unused_column_name(df, "record")
    computed = df.withColumn(temp_col, explode(array(struct_col)))
    fields = {
        name: col(temp_col)[name] for name in computed.schema[temp_col].dataType.names
    }
    return computed.drop(*fields).withColumns(fields).drop(temp_col)

"""An optimization barrier that controls where expensive expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, stack


def with_computed(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row and not inlined into downstream operators.

    Predicate pushdown duplicates the expressions a filter references, and whole-stage codegen can
    fuse many parsing steps into a method too large for the JVM to compile. The single-row generator
    is a barrier to both.
    """
    return frame.withColumn(name, value).withColumn(name, stack(lit(1), name))

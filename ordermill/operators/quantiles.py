"""Exact percentiles for groups of any size. Spark's built-in holds an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ordermill.operators.joins import null_safe_join
from ordermill.operators.ordered import with_running_aggregates
from ordermill.storage import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    **percentiles: int
) -> DataFrame:
    """Compute ``count``, ``mean`` and the named percentiles per group, weighted by ``weight_col``.

    Percentile ``p`` is the value at rank ``ceil(p * count / 100)``, ascending (nearest-rank method).
    """

    def percentile_expr(percent: int) -> Column:
        return F.min(
            when(col("position") * 100 >= col("count") * percent, col(value_col))
        )

    value_counts = df.groupBy(*keys, value_col).agg(F.sum(weight_col).alias(weight_col))
    value_counts = materialize(value_counts, "values")
    totals = value_counts.groupBy(*keys).agg(F.sum(weight_col).alias("count"))
    ranked = with_running_aggregates(
        value_counts, keys, [value_col], position=(F.sum, weight_col)
    )
    return (
        null_safe_join(ranked, totals, keys, "inner")
        .groupBy(*keys, "count")
        .agg(
            (F.sum(col(value_col) * col(weight_col)) / col("count")).alias("mean"),
            *(
                percentile_expr(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )

"""Order-dependent operators that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ordermill.operators.joins import null_safe_join
from ordermill.storage import materialize

SortOrder = Sequence[Column | str]

# Maximum number of rows a single task may merge when applying a row cap.
MAX_SINGLE_TASK_ROWS = 1_000_000

# Functions that merge two partial aggregates, either of which may be null.
_COMBINE = {F.sum: lambda a, b: coalesce(a + b, a, b), F.max: greatest}


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``place``.

    Spark applies this limit in each task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def materialize_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by``; materialize with partition id ``_slice``."""
    sliced = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    return materialize(sliced, "slices")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    inclusive: bool = True,
    reuse_slices: bool = False,
    **measures: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add running sums or maxima, given as ``name=(F.sum or F.max, column)``, to each row.

    Each group is sorted by ``order_by``, which must have no ties. The window ends at the current
    row, or at the previous row if ``inclusive`` is false. Rows are range-partitioned into even
    slices to spread a skewed group over many tasks. Each slice computes a local window and merges
    in the totals of the group's preceding slices, whose number is bounded by the partition count.

    With ``reuse_slices``, the input must have ``_slice`` from :func:`materialize_range_slices`. The
    column is kept so that several calls can share one shuffle. It is null for an unsplit group.
    """
    sliced = df if reuse_slices else materialize_range_slices(df, keys, order_by)
    slice_keys = [*keys, "_slice"]

    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = {
        f"_carried_{name}": agg_fn(name).over(prior_slices)
        for name, (agg_fn, _) in measures.items()
    }
    prefix_df = (
        sliced.filter(isnotnull("_slice"))
        .groupBy(*slice_keys)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
        .withColumns(prefix_cols)
        .drop(*measures)
        .dropna(how="all", subset=list(prefix_cols))
    )

    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local_cols = {
        name: agg_fn(value).over(window) for name, (agg_fn, value) in measures.items()
    }
    combined_cols = {
        name: _COMBINE[agg_fn](col(f"_carried_{name}"), col(name))
        for name, (agg_fn, _) in measures.items()
    }
    # Only a slice's first group can start in an earlier slice, so at most one row per partition
    # is broadcast.
    joined = null_safe_join(
        sliced.withColumns(local_cols), broadcast(prefix_df), slice_keys, "left"
    )
    result = joined.withColumns(combined_cols).drop(*prefix_cols)
    return result if reuse_slices else result.drop("_slice")


def sort_and_limit(
    df: DataFrame,
    columns: Sequence[str],
    cap: int | None,
    max_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Return the first ``cap`` rows by ``columns`` (ascending, nulls first), or all if uncapped.

    A plain ``orderBy().limit()`` sends ``cap`` rows from every partition to one task. Instead, a
    large input is prefiltered to about three times the cap using a sampled cutoff. The candidates
    are merged in one task only if their count is small; otherwise they are ranked in parallel.
    """
    if cap is None:
        return df
    if cap == 0:
        return df.limit(0)
    count = df.count()
    if count <= cap:
        return df
    if count > max(max_task_rows, 4 * cap):
        candidates = materialize(
            _prefilter_by_sampled_cutoff(df, columns, cap), "candidates"
        )
        if (candidate_count := candidates.count()) >= cap:
            df, count = candidates, candidate_count
    if count <= max_task_rows:
        return df.orderBy(*columns).limit(cap)
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()), "rows")
    ranked = with_running_aggregates(
        indexed, [], [*columns, "_row"], _place=(F.sum, lit(1))
    )
    return ranked.filter(col("_place") <= cap).drop("_row", "_place")


def _prefilter_by_sampled_cutoff(
    df: DataFrame, columns: Sequence[str], cap: int
) -> DataFrame:
    """Keep roughly the first ``3 * cap`` rows, using a sort key cutoff estimated from a sample."""
    sort_key = struct(*columns)
    fraction = min(1.0, 32 / cap)
    lowest_keys = (
        df.select(*columns).sample(fraction, seed=0).orderBy(*columns).limit(3 * 32)
    )
    return df.filter(sort_key <= lowest_keys.agg(F.max(sort_key)).scalar())

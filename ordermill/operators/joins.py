"""Equi-joins that handle key skew on either side.

Adaptive query execution (AQE) splits hot keys on the probe side. A duplicate key in the lookup
table causes join fan-out, so identical lookup rows are deduplicated with a ``copies`` count, and
the join multiplies each row's ``units`` weight instead of emitting the row many times.

Spark can split skewed partitions on both sides of an inner join, but not on the right side of a
left join. A left join to a skewed lookup is therefore the union of an inner and an anti join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
)

from ordermill.functions.sizes import estimated_bytes, value_bytes
from ordermill.session import INITIAL_PARTITIONS, SHUFFLE_PARTITIONS
from ordermill.storage import materialize

# Broadcast threshold for tables whose size has been measured rather than estimated.
BROADCAST_BYTES = 32 * 2**20
# Maximum per-row overhead of a broadcast hash table, excluding the row's values.
_ENTRY_BYTES = 80

# A key is skewed if its count in the sample reaches the threshold. This detects a key with 600
# rows 99% of the time and never flags the few duplicates left by a resent export.
_SKEW_SAMPLE_FRACTION = 0.02
_SKEW_SAMPLE_THRESHOLD = 5


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key with potentially skewed data.

    Spark would reuse the aggregate's partitioning for the join, but AQE splits a skewed partition
    only if both sides come directly from a shuffle. A no-op expression on the key forces one.
    """
    return aggregated_df.withColumn(key, greatest(key, key))


def materialize_and_broadcast_if_small(lookup: DataFrame, label: str) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the other side. A larger table is shuffled, and because it is then
    read directly from a scan, AQE can split the join's skewed partitions.

    The threshold applies to the in-memory size, allowing for a value buffer that grows by doubling.
    """
    materialized = materialize(lookup, label)
    row_bytes = 2 * value_bytes(struct("*"), materialized.schema) + _ENTRY_BYTES
    (total_bytes,) = materialized.agg(F.sum(row_bytes)).first()
    return (
        broadcast(materialized)
        if (total_bytes or 0) <= BROADCAST_BYTES
        else materialized
    )


def has_skewed_keys(lookup: DataFrame, key: str) -> bool:
    """Return whether any key occurs hundreds of times, based on a sample of the key column."""
    counts = (
        lookup.select(key)
        .dropna()
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
    )
    return not counts.filter(col("count") >= _SKEW_SAMPLE_THRESHOLD).isEmpty()


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that would fill at least a quarter of a shuffle partition, based on a sample.

    The result has at most four keys per partition, regardless of the input size.
    """
    conf = rows.sparkSession.conf
    num_partitions = int(
        conf.get(INITIAL_PARTITIONS, None) or conf.get(SHUFFLE_PARTITIONS)
    )
    counts = (
        rows.select(key)
        .dropna()
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
    )
    threshold = counts.agg(F.sum("count") / (4 * num_partitions)).scalar()
    is_hot = col("count") >= greatest(threshold, lit(_SKEW_SAMPLE_THRESHOLD))
    return materialize_and_broadcast_if_small(
        counts.filter(is_hot).select(key), "hot-keys"
    )


def deduplicate_with_counts(lookup: DataFrame, key: str) -> DataFrame:
    """Deduplicate the rows with a non-null key, recording each row's count in ``copies``."""
    keyed = lookup.filter(isnotnull(key))
    return prepare_for_skew_join(
        keyed.groupBy(*lookup.columns).agg(count("*").alias("copies")), key
    )


def weighted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a deduplicated lookup, multiplying ``units`` by ``copies`` for matched rows only."""
    units = col("units") * coalesce("copies", lit(1))
    return rows.join(lookup, key, how).withColumn("units", units).drop("copies")


@dataclass(frozen=True)
class Lookup:
    """A lookup table of any size, holding ``rows`` with a ``copies`` count and a join ``key``."""

    rows: DataFrame
    key: str
    is_heavy: bool

    @classmethod
    def of(cls, table: DataFrame, key: str) -> Self:
        """Build a lookup, deduplicating the table only if it has skewed keys.

        Without skew, deduplication would add a shuffle and barely shrink the table, so each row
        is kept with ``copies`` set to 1. The joined totals are the same either way.
        """
        if has_skewed_keys(table, key):
            return cls(deduplicate_with_counts(table, key), key, is_heavy=True)
        keyed = table.filter(isnotnull(key)).withColumn("copies", lit(1).cast("bigint"))
        return cls(keyed, key, is_heavy=False)

    @classmethod
    def folded(cls, table: DataFrame, key: str, how: str) -> Self:
        """Deduplicate a dimension table. Skew matters only for a non-broadcast left join."""
        is_skewed = (
            how == "left"
            and not _is_auto_broadcast(table)
            and has_skewed_keys(table, key)
        )
        return cls(deduplicate_with_counts(table, key), key, is_skewed)

    def with_rows(self, rows: DataFrame) -> Self:
        """Return a copy of this lookup with other rows, such as a subset or a materialized copy."""
        return replace(self, rows=rows)

    def match(self, units: DataFrame, how: str = "inner") -> DataFrame:
        """Apply an inner or left :func:`weighted_join`, handling skew left after deduplication."""
        if not self.is_heavy:
            return weighted_join(units, self.rows, self.key, how)
        units = prepare_for_skew_join(units, self.key)
        matched = weighted_join(units, self.rows, self.key)
        if how == "inner":
            return matched
        lookup_keys = deduplicate_with_counts(self.rows.select(self.key), self.key)
        unmatched = units.join(lookup_keys, self.key, "left_anti")
        return matched.unionByName(unmatched, allowMissingColumns=True)


def skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Left join to a lookup that may be skewed on ``key``, emitting every matching pair of rows."""
    if _is_auto_broadcast(lookup) or not has_skewed_keys(lookup, key):
        return rows.join(lookup, condition, "left")
    unmatched = rows.join(
        deduplicate_with_counts(lookup.select(key), key), condition, "left_anti"
    )
    return rows.join(lookup, condition).unionByName(unmatched, allowMissingColumns=True)


def _is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within ``autoBroadcastJoinThreshold``."""
    limit = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= limit


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )

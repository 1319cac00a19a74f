"""Prune a large history table to the keys of one batch before any shuffle."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    unix_date,
    unix_micros,
    zeroifnull,
)

from ordermill.functions.sizes import estimated_bytes, row_bytes
from ordermill.operators.joins import BROADCAST_BYTES, null_safe_join

# Maximum number of ranges covering a batch's first key, and of values collected to build them.
KEY_RANGES = 64
_MAX_VALUES = 2**16

# A history up to this multiple of the size of the batch's keys is cheaper to scan than to filter.
_SHORT_HISTORY = 4

# Key types that support range filters, with conversions to an integer and back to a SQL literal.
_NUMERIC_CONVERTERS = {"bigint": col, "date": unix_date, "timestamp": unix_micros}
_LITERAL_TEMPLATES = {
    "bigint": "{}L",
    "date": "date_from_unix_date({})",
    "timestamp": "timestamp_micros({}L)",
}


class BatchKeyFilter:
    """Filters a history table by the keys of a batch.

    Range predicates on the first key are pushed down to the scan, which skips row groups and pages
    outside them. The keys are also broadcast if their measured size is small enough.
    """

    def __init__(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        self._keys = list(keys)
        self._rows = batch.select(*keys)
        self._broadcast_bytes = broadcast_bytes
        self._first, self._first_type = self._rows.dtypes[0]

    def select(self, history: DataFrame) -> DataFrame:
        """Return exactly the rows of ``history`` whose keys are in the batch (null-safe)."""
        batch_keys = (
            broadcast(self._rows) if self._is_small() else self._rows.distinct()
        )
        if self._is_long(history):
            matches_null_key = isnull(self._first) & lit(self._extent["nulls"] > 0)
            history = history.filter(self._covered | matches_null_key)
        return null_safe_join(history, batch_keys, self._keys, "left_semi")

    def narrow(self, history: DataFrame) -> DataFrame:
        """Return a superset of the rows that a join with the batch can match, without a shuffle."""
        if not self._is_long(history):
            return history
        pruned = history.filter(self._covered)
        if not self._is_small():
            return pruned
        return pruned.join(broadcast(self._rows), self._keys, "left_semi")

    def _is_long(self, history: DataFrame) -> bool:
        return estimated_bytes(history) > _SHORT_HISTORY * self._extent["size_bytes"]

    def _is_small(self) -> bool:
        return self._extent["size_bytes"] <= self._broadcast_bytes

    def _number(self) -> Column:
        converter = _NUMERIC_CONVERTERS.get(self._first_type)
        return converter(self._first).cast("bigint") if converter else lit(0)

    @cached_property
    def _extent(self) -> Row:
        return self._rows.agg(
            zeroifnull(F.sum(row_bytes(self._rows))).alias("size_bytes"),
            count(self._first).alias("values"),
            count_if(isnull(self._first)).alias("nulls"),
            F.min(self._number()).alias("low"),
            F.max(self._number()).alias("high"),
        ).first()

    @cached_property
    def _covered(self) -> Column:
        """A range predicate on the first key that excludes the widest gaps in the batch."""
        if self._first_type not in _LITERAL_TEMPLATES or not self._extent["values"]:
            return lit(bool(self._extent["values"]))
        # For large batches, group values into equal-width buckets and keep each one's min and max.
        span = self._extent["high"] - self._extent["low"]
        shift = (
            (span // _MAX_VALUES).bit_length()
            if self._extent["values"] > _MAX_VALUES
            else 0
        )
        numeric_key = self._number()
        buckets = self._rows.dropna(subset=self._first).groupBy(
            shiftright(numeric_key, shift)
        )
        bucket_bounds = buckets.agg(F.min(numeric_key), F.max(numeric_key)).toArrow()
        lows, highs = (
            np.sort(column.to_numpy()) for column in bucket_bounds.columns[1:]
        )
        gaps = (lows[1:] - highs[:-1]).view(np.uint64)
        split_indices = np.sort(
            np.argsort(gaps)[::-1][: min(KEY_RANGES - 1, (gaps > 1).sum())]
        )
        to_literal = _LITERAL_TEMPLATES[self._first_type].format
        ranges = zip(
            [lows[0], *lows[split_indices + 1]], [*highs[split_indices], highs[-1]]
        )
        key = f"`{self._first}`"
        predicates = (
            f"{key} >= {to_literal(low)} AND {key} <= {to_literal(high)}"
            for low, high in ranges
        )
        return expr(" OR ".join(predicates))

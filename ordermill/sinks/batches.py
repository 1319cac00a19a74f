"""Parquet tables updated in numbered batches, with exactly-once semantics per batch.

Each batch is written to its own folder and becomes visible only once the write is committed.
Committed folders are immutable, so a job that fails midway can safely retry the same batch.
A table supports a single writer at a time, so committed batches are listed only when it is opened.

Rows are sorted by the table's key columns to enable data skipping when filtering by key.
"""

import re
from collections.abc import Callable, Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, to_json, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.errors import OrdermillError
from ordermill.operators.batch_keys import BatchKeyFilter
from ordermill.operators.joins import null_safe_join
from ordermill.operators.ordered import first_per_group
from ordermill.sinks.lake import SUCCESS_MARKER, write_marked
from ordermill.storage import glob, materialize, scratch_scope, stored_bytes

# Maximum number of folders per read. At this limit the newest folders are compacted, along with
# each older one up to MERGE_RATIO times their total size, so small changes never rewrite a large table.
MOST_PARTS = 12
MERGE_RATIO = 2

Transform = Callable[[DataFrame], DataFrame]
# The first and last batch IDs (inclusive) stored in a folder.
BatchRange = tuple[int, int]


class AppendTable:
    """An append-only table written in batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        self._schema = StructType([*fields, StructField("_batch", LongType())])
        names = (
            path.split("/")[-2]
            for path in glob(spark, folder, f"batch*/{SUCCESS_MARKER}")
        )
        batch_ids = (re.findall(r"\d+", name) for name in names)
        self._finished = {(int(ids[0]), int(ids[-1])) for ids in batch_ids}

    @property
    def end(self) -> int:
        """The last committed batch ID plus one, or 0 if no batch is committed."""
        return max((last + 1 for _, last in self._finished), default=0)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(first <= batch_id <= last for first, last in self._finished)

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write the batch unless it is already committed, and return its stored rows."""
        if not self.has(batch_id):
            if batch_id < self.end:
                raise OrdermillError(
                    f"{self._folder} is at batch {self.end - 1}, past {batch_id}"
                )
            self._make_room()
            self._store((batch_id, batch_id), rows.withColumn("_batch", lit(batch_id)))
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of a committed batch."""
        return self._scan([(batch_id, batch_id)]).drop("_batch")

    def read(
        self, before: float = inf, prefilter: Transform | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``.

        ``prefilter`` is applied to the stored rows first. It is skipped if there are no batches.
        """
        parts = self._live_parts(before)
        return self._assemble(
            parts, prefilter if prefilter and parts else _identity
        ).drop("_batch")

    def _assemble(self, parts: list[BatchRange], prefilter: Transform) -> DataFrame:
        return prefilter(self._scan(parts))

    def _live_parts(self, before: float) -> list[BatchRange]:
        """Return the fewest batch ranges that cover all earlier batches, oldest first."""
        active_parts = []
        for first, last in sorted(self._finished, key=lambda part: (part[0], -part[1])):
            if last < before and (not active_parts or first > active_parts[-1][1]):
                active_parts.append((first, last))
        return active_parts

    def _make_room(self) -> None:
        parts = self._live_parts(inf)
        if len(parts) < MOST_PARTS:
            return
        sizes = [stored_bytes(self._spark, self._path(part)) for part in parts]
        start = len(parts) - 2
        while start and sizes[start - 1] <= MERGE_RATIO * sum(sizes[start:]):
            start -= 1
        rows = self._assemble(parts[start:], _identity)
        tie_breaker = xxhash64(to_json(struct(*rows.columns)))
        rows = rows.repartitionByRange(*self._keys, tie_breaker) if self._keys else rows
        self._store((parts[start][0], parts[-1][1]), rows)

    def _store(self, part: BatchRange, rows: DataFrame) -> None:
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        sorted_df = rows.sortWithinPartitions(*self._keys) if self._keys else rows
        write_marked(sorted_df, self._path(part))
        self._finished.add(part)

    def _path(self, part: BatchRange) -> str:
        first, last = part
        name = (
            f"batch-{first:010d}"
            if first == last
            else f"batches-{first:010d}-{last:010d}"
        )
        return f"{self._folder}/{name}"

    def _scan(self, parts: list[BatchRange]) -> DataFrame:
        rows = self._spark.read.schema(self._schema).parquet(*map(self._path, parts))
        # An explicit limit(0) lets the optimizer eliminate joins against an empty table.
        return rows if parts else rows.limit(0)


class KeyedTable(AppendTable):
    """A table with one row per key. Each batch stores only its inserted or updated rows."""

    def merge(self, batch_id: int, changes: DataFrame, merge_fn: Transform) -> None:
        """Upsert ``changes``, which must be unique by key.

        ``merge_fn`` receives the union of the changes and the existing rows with matching keys,
        and must return one row per key.
        """
        if self.has(batch_id):
            return
        with scratch_scope(self._spark):
            if self._live_parts(batch_id):
                changes = materialize(changes, "changes")
                changes = merge_fn(self.lookup(changes, batch_id).unionByName(changes))
            self.write(batch_id, changes)

    def lookup(self, keys_df: DataFrame, before: float = inf) -> DataFrame:
        """Return the rows from :meth:`read` whose keys appear in ``keys_df``."""
        return self.read(before, BatchKeyFilter(keys_df, self._keys).select)

    def _assemble(self, parts: list[BatchRange], prefilter: Transform) -> DataFrame:
        """Return the latest row per key. The base part (oldest and largest) is only filtered."""
        base_df = prefilter(self._scan(parts[:1]))
        if len(parts) < 2:
            return base_df
        updates = prefilter(self._scan(parts[1:]))
        unchanged = null_safe_join(
            base_df, updates.select(*self._keys), self._keys, "left_anti"
        )
        if len(parts) > 2:
            updates = first_per_group(updates, self._keys, [desc("_batch")])
        return unchanged.unionByName(updates)


def _identity(rows: DataFrame) -> DataFrame:
    return rows

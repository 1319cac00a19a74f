"""Shard rows by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row is assigned to the first node clockwise from
its key whose shard has capacity. Rows on the same arc probe the same nodes, so allocations are
computed from per-arc counts, and each row's shard is then looked up by its rank within the arc.
"""

from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from ordermill.llm.frames import join_results, document_key, read_corpus
from ordermill.llm.tasks import apply_batch_udf, utf8
from ordermill.operators.joins import materialize_and_broadcast_if_small
from ordermill.operators.ordered import with_running_aggregates
from ordermill.storage import materialize

SHARDS = 24
VIRTUAL_NODES = 256

_ALLOCATION_COLUMNS = (
    "wave",
    "arc",
    "first_rank",
    "end_rank",
    "to_shard",
    "first_slot",
)


class Ring:
    """A hash ring of sorted virtual node ``positions`` and their shards (``owners``).

    A shard's node positions are independent of the shard count, so adding a shard moves few rows.
    """

    def __init__(self, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> None:
        if min(shards, virtual_nodes) < 1:
            raise ValueError("a ring needs a shard and a node for it")
        nodes = sorted(
            (xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self.shards = shards
        self.positions = np.array([position for position, _ in nodes])
        self.owners = [shard for _, shard in nodes]

    def arcs(self, positions: list[int]) -> np.ndarray:
        """Return the index of the first node at or after each position."""
        return np.searchsorted(self.positions, positions) % len(self.positions)

    def capacities(self, n_rows: int, slack: float) -> list[int]:
        """Return each shard's row capacity. With zero slack, the capacities sum to ``n_rows``."""
        if slack:
            return [ceil((1 + slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]

    def walk(
        self, counts: Mapping[tuple[int, int], int], slack: float
    ) -> Iterator[tuple]:
        """Allocate row counts keyed by (wave, arc) to shards, yielding ``_ALLOCATION_COLUMNS`` tuples.

        A wave is a priority level, processed highest first. All rows in a wave try their primary
        node before any probes the next, so overflow never displaces a row of the same wave from its
        primary shard.
        """
        capacities = self.capacities(sum(counts.values()), slack)
        loads = [0] * self.shards
        for wave in sorted({wave for wave, _ in counts}, reverse=True):
            next_rank, probe_offset = {
                arc: 0 for arc_wave, arc in sorted(counts) if arc_wave == wave
            }, 0
            while next_rank:
                for arc, rank in next_rank.items():
                    shard = self.owners[(arc + probe_offset) % len(self.owners)]
                    if n_assigned := min(
                        counts[wave, arc] - rank, capacities[shard] - loads[shard]
                    ):
                        yield wave, arc, rank, rank + n_assigned, shard, loads[shard]
                        next_rank[arc] += n_assigned
                        loads[shard] += n_assigned
                next_rank = {
                    arc: rank
                    for arc, rank in next_rank.items()
                    if rank < counts[wave, arc]
                }
                probe_offset += 1


def assign_shards(
    df: DataFrame, ring: Ring, shard_key: Column | str, slack: float = 0
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` within it. Requires a ``doc_id`` column.

    No shard exceeds ``1 + slack`` times the mean row count, rounded up. With zero slack, shard sizes
    differ by at most one; with positive slack, fewer rows move when a shard is added.

    Rows with the same key are colocated unless their shard reaches capacity partway through. Large
    groups are assigned first to make this rare. A group larger than a shard overflows like any other
    rows and is ranked across multiple tasks. Null is a valid key, and each duplicate row gets its
    own slot.

    Empty input returns no rows. Existing ``shard`` and ``slot`` columns are replaced, and all other
    columns are shuffled; :func:`write_shards` keeps the text out of these shuffles.
    """
    if slack < 0:
        raise ValueError("with negative slack the shards cannot hold all rows")
    payload = df.drop("shard", "slot")
    keyed = payload.select(
        xxhash64(shard_key).alias("position"), struct("*").alias("row")
    )
    keyed = materialize(keyed, "positions")
    groups = keyed.groupBy("position").agg(floor(log2(count("*"))).alias("wave"))
    with_arcs = keyed.join(
        materialize_and_broadcast_if_small(groups.filter("wave > 0"), "groups"),
        "position",
        "left",
    ).select(
        zeroifnull("wave").alias("wave"),
        apply_batch_udf(ring.arcs, "bigint", col("position")).alias("arc"),
        "position",
        "row",
    )
    with_arcs = materialize(with_arcs, "arcs")

    # Safe to collect: at most one count per node for each of 64 waves.
    counts = {
        (wave, arc): n
        for wave, arc, n in with_arcs.groupBy("wave", "arc").count().collect()
    }
    allocations = [
        dict(zip(_ALLOCATION_COLUMNS, allocation))
        for allocation in ring.walk(counts, slack)
    ]
    schema = pa.schema(dict.fromkeys(_ALLOCATION_COLUMNS, pa.int64()))
    allocations = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(allocations, schema)
    )

    order_by = ["position", "row.doc_id", xxhash64(to_json("row"))]
    ranked = with_running_aggregates(
        with_arcs, ["wave", "arc"], order_by, count=(F.sum, lit(1))
    )
    rank = col("count") - 1
    return (
        ranked.join(broadcast(allocations), ["wave", "arc"])
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select(
            "row.*",
            col("to_shard").cast("int").alias("shard"),
            (col("first_slot") + rank - col("first_rank")).alias("slot"),
        )
    )


def write_shards(
    docs: DataFrame, ring: Ring, output_dir: str, slack: float = 0
) -> None:
    """Write rows as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``.

    Identical texts are colocated as described in :func:`assign_shards`. Rows with the same ID and
    text are treated as interchangeable, so one may be written in place of the others.
    """
    keys = docs.select(document_key().alias("document"), "doc_id")
    assignments = assign_shards(keys, ring, "document.text_hash", slack).drop("doc_id")
    sharded = join_results(
        docs, document_key(), materialize(assignments, "places"), "inner"
    )
    partitioned = sharded.repartitionByRange("shard", "slot").dropDuplicates(
        ["shard", "slot"]
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign all documents by text hash to 24 shards whose row counts differ by at most one."""
    doc_metadata = read_corpus(spark, folder).select(
        "doc_id",
        (octet_length(utf8()).cast("bigint") + 8).alias("size"),
        crc32(utf8()).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(doc_metadata, Ring(SHARDS), "text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )

"""Tests for consistent hashing: bounded loads, clockwise overflow and minimal rebalancing."""

import zlib
from collections import Counter, defaultdict
from itertools import takewhile
from math import ceil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from ordermill.llm.sharding import Ring, assign_shards, run_sharding, write_shards
from tests.llm.corpora import index_by_id, corpus_folder, corpus_rows, make_documents
from tests.support import assert_tables_equal, make_df, collect_records


def shard_sizes(rows) -> list[int]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(max(slots_by_shard) + 1)]


def test_corpus_shards_are_balanced_and_duplicate_texts_are_colocated(spark):
    actual = index_by_id(run_sharding(spark, corpus_folder()))
    shards_by_text = defaultdict(set)
    for row in corpus_rows():
        result = actual[row["doc_id"]]
        data = row["text"].encode()
        assert (result["size"], result["text_crc32"]) == (
            len(data) + 8,
            zlib.crc32(data),
        )
        shards_by_text[data].add(result["shard"])
    assert Counter(shard_sizes(actual.values())) == {42: 16, 41: 8}
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize("slack", [0, 0.1])
def test_overflow_skips_only_full_shards_under_key_skew(spark, slack):
    ring = Ring(7, virtual_nodes=3)
    docs = make_documents(spark, [None if i % 3 == 0 else str(i) for i in range(1000)])
    hashed_df = docs.withColumn("hash", xxhash64("text"))
    rows = collect_records(assign_shards(hashed_df, ring, "text", slack))
    loads = shard_sizes(rows)
    capacities = ring.capacities(1000, slack)
    assert sorted(row["doc_id"] for row in rows) == list(range(1000))
    assert max(loads) == ceil((1 + slack) * 1000 / 7)
    for row in rows:
        start_index = sum(position < row["hash"] for position in ring.positions)
        skipped_shards = takewhile(row["shard"].__ne__, (ring.owners * 2)[start_index:])
        assert all(loads[shard] == capacities[shard] for shard in skipped_shards)


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.11), (0.25, 0.05)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        index_by_id(assign_shards(docs, Ring(n), "doc_id", slack)) for n in (24, 25)
    )
    moved_count = sum(
        row["shard"] != after[doc_id]["shard"] for doc_id, row in before.items()
    )
    assert moved_count <= most_moved * len(before)


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [str(i % 40) for i in range(200)])
    assert_tables_equal(
        *(assign_shards(df, Ring(6), "text") for df in (docs, docs.repartition(3)))
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = [(1, "same")] * 3 + [(None, None)] + [(i, f"text {i}") for i in range(2, 10)]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    write_shards(docs, Ring(3), str(tmp_path / "shards"))
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(docs.columns), docs
    )
    for shard in range(3):
        assert pq.read_table(tmp_path / f"shards/shard={shard}")[
            "slot"
        ].to_pylist() == [0, 1, 2, 3]

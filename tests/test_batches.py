"""Tests for tables that commit each batch ID exactly once."""

from os.path import dirname

import pytest
from pyspark.sql import functions as F

from ordermill.errors import OrdermillError
from ordermill.operators.batch_keys import BatchKeyFilter
from ordermill.sinks import batches
from ordermill.sinks.batches import AppendTable, KeyedTable
from tests.support import assert_rows_equal, make_df, count_scanned_rows

SCHEMA = "key bigint, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def merged_batch_ranges(folder) -> list[tuple[int, ...]]:
    return sorted(
        tuple(map(int, path.name.split("-")[1:])) for path in folder.glob("batches-*")
    )


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path, crash_once):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.write(0, make_df(spark, SCHEMA, [(1, 1)]))
    crash_once("batch-0000000002")
    with pytest.raises(ConnectionError):
        table.write(2, make_df(spark, SCHEMA, [(2, -1)]))
    assert_rows_equal(table.read(), [(1, 1)])
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [(1, 1)])

    table.write(2, make_df(spark, SCHEMA, [(2, 2)]))
    table.write(2, make_df(spark, SCHEMA, [(2, -2)]))
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])
    with pytest.raises(OrdermillError, match="past 1"):
        table.write(1, make_df(spark, SCHEMA, []))


def test_keyed_table_snapshots_are_unchanged_by_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_PARTS", 4)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    changes = [[(1, 1), (None, 1)], [(1, 2), (2, 1)], [(1, 4)], [], [(None, 2), (3, 1)]]
    totals, snapshots = {}, []
    for batch_id, rows in enumerate(changes):
        table.merge(batch_id, make_df(spark, SCHEMA, rows), add_up)
        totals |= {key: totals.get(key, 0) + delta for key, delta in rows}
        snapshots.append(list(totals.items()))
    table.merge(1, make_df(spark, SCHEMA, changes[1]), add_up)

    assert merged_batch_ranges(tmp_path) == [(0, 3)]
    for batch_id, snapshot in enumerate(snapshots):
        assert_rows_equal(table.read(before=batch_id + 1), snapshot)
    assert_rows_equal(
        table.lookup(make_df(spark, SCHEMA, [(None, 0), (9, 0)])), [(None, 3)]
    )


def test_compacting_small_batches_does_not_rewrite_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    large_df = spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS total")
    small_df = make_df(spark, SCHEMA, [(-1, 1)])
    for batch_id, batch_df in enumerate([large_df, small_df, small_df, large_df]):
        table.write(batch_id, batch_df)
    assert merged_batch_ranges(tmp_path) == [(1, 2)]
    table.write(4, small_df)
    assert merged_batch_ranges(tmp_path) == [(0, 3), (1, 2)]
    assert KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).read().count() == 50_001


def test_compaction_bounds_the_number_of_directories_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(50):
        table.write(batch_id, make_df(spark, SCHEMA, [(batch_id, 1)]))
        assert (
            len({dirname(file) for file in table.read().inputFiles()})
            <= batches.MOST_PARTS
        )
    for before in (7, 50):
        reopened = AppendTable(spark, str(tmp_path), SCHEMA, ["key"])
        assert_rows_equal(
            reopened.read(before), [(batch_id, 1) for batch_id in range(before)]
        )


def test_small_batch_prunes_scan_of_history_with_null_keys(spark, tmp_path):
    nullable_key_expr = "if(id % 2000 = 0, null, id) AS key"
    history_df = spark.range(0, 1_000_000, 1, 4).selectExpr(
        nullable_key_expr, "1L AS total"
    )
    history_df.write.parquet(str(tmp_path / "export"))
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    table.write(0, add_up(history_df).repartition(2))
    batch_df = make_df(spark, SCHEMA, [(5, 0), (999_999, 0), (None, 0)])

    filtered_df = BatchKeyFilter(batch_df, ["key"]).narrow(
        spark.read.parquet(str(tmp_path / "export"))
    )
    stored_df = table.lookup(batch_df)

    assert max(count_scanned_rows(filtered_df), count_scanned_rows(stored_df)) < 100_000
    assert_rows_equal(filtered_df, [(5, 1), (999_999, 1)])
    assert_rows_equal(stored_df, [(5, 1), (999_999, 1), (None, 500)])

"""Tests for order item history: correctness for hot and non-hot keys, and shuffle behavior."""

import re
from datetime import timedelta
from random import Random

import pytest

from ordermill.definitions import load_sql
from ordermill.jobs import history
from ordermill.operators import ordered
from ordermill.operators.joins import hot_keys
from ordermill.session import COALESCE_PARTITIONS, SHUFFLE_PARTITIONS
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    export,
    final_plan,
    run_duckdb_query,
    utc,
    write_exports,
)

HOT_ITEMS = [(1,), (2,), (3,)]


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    """Skewed data with nulls, ties and duplicates. Hot items 1-3 change often, once and never."""
    rng = Random(0)
    hours = [utc("2024-01-01") + timedelta(hours=i) for i in range(2000)]

    def random_state() -> tuple:
        return rng.choice(["Shipped", " SHIPPED", "", None]), rng.choice(["5.00", None])

    rows = [(1, *random_state(), rng.choice(hours)) for _ in hours]
    rows += [
        (2, "Shipped" if hour < hours[1500] else None, None, hour) for hour in hours
    ]
    rows += [(3, None, None, hour) for hour in hours]
    other_ids = [None, *range(4, 200)] * 4
    rows += [
        (item_id, *random_state(), rng.choice([None, *hours[:4]]))
        for item_id in other_ids
    ]
    rows += rows[::5]
    rng.shuffle(rows)
    items = export("order_items", "id status sale_price exported_at", rows)
    return write_exports(tmp_path_factory.mktemp("busy"), order_items=items)


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, COALESCE_PARTITIONS: False})


def test_versions_span_hot_key_slices(spark, busy_shop, as_if_large):
    assert_rows_equal(
        hot_keys(*read_exports(spark, busy_shop, "order_items"), "id"), HOT_ITEMS
    )
    expected = run_duckdb_query(load_sql("jobs", "order_item_history"), busy_shop)
    assert_tables_equal(history.run_order_item_history(spark, busy_shop), expected)


def test_history_slices_only_hot_keys_and_avoids_shuffle_joins(
    spark, busy_shop, as_if_large, monkeypatch
):
    materialized = []

    def spy_materialize(df, label):
        materialized.append(materialize(df, label))
        return materialized[-1]

    monkeypatch.setattr(ordered, "materialize", spy_materialize)
    versions = history.order_item_history(
        *read_exports(spark, busy_shop, "order_items")
    )
    (slices,) = materialized
    assert_rows_equal(slices.select("item_id").distinct(), HOT_ITEMS)
    assert slices.filter("item_id = 2").select("_slice").distinct().count() > 2
    assert not re.search("SortMergeJoin|ShuffledHashJoin", final_plan(versions))


@pytest.mark.parametrize(("partitions", "expected"), [(4, [(0,)]), (100, [(0,), (1,)])])
def test_hot_key_threshold_depends_on_partition_count(
    spark, configure, partitions, expected
):
    configure({SHUFFLE_PARTITIONS: partitions})
    key = "CASE WHEN id % 5 = 0 THEN 0 WHEN id % 50 = 1 THEN 1 WHEN id % 2 = 0 THEN id END AS key"
    assert_rows_equal(hot_keys(spark.range(200_000).selectExpr(key), "key"), expected)

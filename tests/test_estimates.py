"""Tests that approximate aggregates stay within their documented error bounds."""

import pytest
from ordermill.plans import estimates
from tests.support import collect_rows, run_duckdb_query


@pytest.fixture(params=["shop", "awkward_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT product_distribution_center_id AS center_id,
               date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS order_month,
               count(*), count(DISTINCT order_id), count(DISTINCT user_id)
        FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
        WHERE o.created_at IS NOT NULL GROUP BY center_id, ROLLUP (order_month)"""
    actual = collect_rows(estimates.run_approx_distinct_counts(spark, folder))
    for estimated, exact in zip(
        actual, collect_rows(run_duckdb_query(sql, folder)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)

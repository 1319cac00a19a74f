"""Tests that evaluate the models on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ordermill.functions.calendar import utc_midnight
from ordermill.plans import recommendations
from ordermill.plans.customers import (
    SEGMENT_FEATURES,
    customer_segments,
    run_customer_segments,
)
from ordermill.plans.forecast import (
    FORECAST_START,
    demand_forecast,
    run_demand_forecast,
)
from ordermill.plans.recommendations import run_product_recommendations
from ordermill.plans.returns import SCORE_FROM, return_risk, run_return_risk
from ordermill.sources.tables import read_exports
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    export,
    collect_rows,
    run_duckdb_query,
)

SOLD_ITEMS_SQL = """(
    SELECT user_id, product_id, product_distribution_center_id AS center_id,
           (o.created_at AT TIME ZONE 'UTC')::DATE AS day
    FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
    WHERE day IS NOT NULL)"""


def daily_units(folder: str) -> Counter:
    sql = f"SELECT center_id, day FROM {SOLD_ITEMS_SQL} WHERE center_id IS NOT NULL"
    return Counter(collect_rows(run_duckdb_query(sql, folder)))


def test_forecast_outperforms_seasonal_naive_baseline(spark, shop):
    sales = daily_units(shop)
    squared_error = 0
    naive_squared_error = 0
    for center, day, forecast, actual in collect_rows(run_demand_forecast(spark, shop)):
        baseline_day = FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)
        squared_error += (forecast - actual) ** 2
        naive_squared_error += (sales[center, baseline_day] - actual) ** 2
    assert squared_error < naive_squared_error


def test_forecast_covers_centers_with_history_and_ignores_future_sales(
    spark, awkward_shop
):
    items, inventory = read_exports(
        spark, awkward_shop, "order_items", "inventory_items"
    )
    sales = daily_units(awkward_shop)
    days = [FORECAST_START + timedelta(i) for i in range(28)]
    centers = {center for center, day in sales if day < FORECAST_START}

    forecast = demand_forecast(items, inventory)

    actuals = [(center, day, sales[center, day]) for center in centers for day in days]
    assert_rows_equal(forecast.drop("forecast_units"), actuals)
    assert all(
        0 <= units < np.inf
        for (units,) in collect_rows(forecast.select("forecast_units"))
    )
    history_only = demand_forecast(
        items.where(col("created_at") < utc_midnight(FORECAST_START)), inventory
    )
    assert_tables_equal(
        history_only.drop("actual_units"), forecast.drop("actual_units")
    )


def test_return_risk_meets_auc_and_calibration_thresholds(spark, shop):
    scored = run_return_risk(spark, shop).toArrow().to_pandas()
    returned = scored["returned"]
    probability = scored["return_probability"]
    u_statistic = (
        probability.rank()[returned].sum() - returned.sum() * (returned.sum() + 1) / 2
    )
    assert u_statistic / (returned.sum() * (~returned).sum()) >= 0.65
    assert abs(probability.mean() - returned.mean()) <= 0.03


def test_return_risk_scores_each_item_once_without_target_leakage(spark, awkward_shop):
    items, *lookups = read_exports(
        spark, awkward_shop, "order_items", "inventory_items", "products"
    )
    holdout_sql = f"""
        SELECT id AS item_id, count(returned_at) > 0 AS returned FROM order_items
        WHERE id IS NOT NULL AND created_at IS NOT NULL AND delivered_at IS NOT NULL
        GROUP BY id HAVING min(created_at AT TIME ZONE 'UTC') >= '{SCORE_FROM}'"""
    expected = run_duckdb_query(holdout_sql, awkward_shop)

    scored = return_risk(items, *lookups)

    assert_tables_equal(scored.drop("return_probability"), expected)
    assert all(0 <= probability <= 1 for _, _, probability in collect_rows(scored))
    is_history = ~col("id").isin(expected["item_id"].to_pylist())
    outcome_columns = ("status", "returned_at", "exported_at")
    masked = items.withColumns(
        {name: when(is_history, col(name)) for name in outcome_columns}
    )
    assert_tables_equal(
        return_risk(masked, *lookups).drop("returned"), scored.drop("returned")
    )


def split_purchases(folder: str) -> tuple[dict[int, set], set[tuple]]:
    """Return each customer's training-period products and the holdout (customer, product) pairs."""
    sql = f"SELECT user_id, product_id, day FROM {SOLD_ITEMS_SQL} WHERE COLUMNS('user|product') IS NOT NULL"
    history, holdout = defaultdict(set), set()
    for user, product, day in collect_rows(run_duckdb_query(sql, folder)):
        if day < recommendations.HISTORY_END:
            history[user].add(product)
        else:
            holdout.add((user, product))
    return history, holdout


def test_recommendations_outperform_popularity_baseline(spark, shop):
    history, holdout = split_purchases(shop)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (user, product)
        for user, purchased in history.items()
        for product in [
            p for p in popular[: len(purchased) + 10] if p not in purchased
        ][:10]
    }
    recommended = set(
        collect_rows(
            run_product_recommendations(spark, shop).select("user_id", "product_id")
        )
    )
    assert len(recommended & holdout) >= 1.1 * len(baseline & holdout)


def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_ROW", 7)
    history, _ = split_purchases(awkward_shop)
    catalogue = set().union(*history.values())
    recs_by_user = defaultdict(list)
    for user, *recommended in collect_rows(
        run_product_recommendations(spark, awkward_shop)
    ):
        recs_by_user[user].append(recommended)

    assert recs_by_user.keys() == {
        user for user, purchased in history.items() if purchased != catalogue
    }
    for user, recommended in recs_by_user.items():
        ranks, products, scores = zip(*recommended)
        candidates = catalogue - history[user]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & candidates) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)


def test_segments_form_compact_clusters(spark, shop):
    users = run_customer_segments(spark, shop).toArrow().to_pandas()
    log_features = np.log1p(users[list(SEGMENT_FEATURES)].clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(users["segment"]).mean()
    sq_dists = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_dists.argmin(axis=1) == users["segment"]).mean() >= 0.9
    assert (
        sq_dists[users.index, users["segment"]].sum()
        <= 0.45 * (scaled.to_numpy() ** 2).sum()
    )


def test_segments_include_exact_rfm_features(spark, awkward_shop):
    features_sql = """
        SELECT user_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
               count(DISTINCT order_id) AS order_count,
               coalesce(sum(sale_price), 0)::DOUBLE AS total_amount
        FROM (SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM order_items)
        WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id"""
    actual = run_customer_segments(spark, awkward_shop)
    assert_tables_equal(
        actual.drop("segment"), run_duckdb_query(features_sql, awkward_shop)
    )


@pytest.mark.parametrize("users", [1, 3])
def test_customers_with_identical_features_share_a_segment(spark, users):
    items = export(
        "order_items", "user_id created_at", [(i, "2024-01-01") for i in range(users)]
    )
    actual = customer_segments(spark.createDataFrame(items))
    assert_rows_equal(actual, [(user, 0, 0, 0.0, 0) for user in range(users)])

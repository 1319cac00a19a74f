"""Tests for the generic operators against brute-force results, on small- and large-input paths."""

import math
from collections import Counter
from itertools import combinations, permutations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from ordermill.operators.batch_keys import BatchKeyFilter
from ordermill.operators.components import with_connected_components
from ordermill.operators.itemsets import frequent_pairs, frequent_itemsets
from ordermill.operators.joins import (
    has_skewed_keys,
    skew_aware_left_join,
    materialize_and_broadcast_if_small,
)
from ordermill.operators.nearest import FLAT_DEGREES, GREAT_CIRCLE, with_nearest_site
from ordermill.operators.ordered import sort_and_limit, with_running_aggregates
from ordermill.operators.quantiles import exact_percentiles
from ordermill.operators.transport import solve_transport
from tests.support import (
    assert_rows_equal,
    final_plan,
    make_df,
    haversine_km,
    collect_rows,
)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_span_hot_key_slices(spark, inclusive):
    rng = Random(0)
    group_sizes = {"hot": 300, None: 60, "single": 1}
    rows, expected = [], []
    for key, size in group_sizes.items():
        values = [rng.choice([None, *range(-5, 50)]) for _ in range(size)]
        for i, value in enumerate(values):
            frame = [v for v in values[: i + inclusive] if v is not None]
            rows.append((key, i, value))
            expected.append(
                (key, i, value, sum(frame) if frame else None, max(frame, default=None))
            )
    rng.shuffle(rows)
    df = make_df(spark, "key string, no int, value int", rows)
    aggregates = {"total": (F.sum, "value"), "most": (F.max, "value")}
    assert_rows_equal(
        with_running_aggregates(df, ["key"], ["no"], inclusive=inclusive, **aggregates),
        expected,
    )


@pytest.mark.parametrize(
    ("cap", "one_task_rows"),
    [
        (None, 10),
        (0, 10),
        (2000, 10),
        (1, 500),
        (70, 5000),
        (70, 1000),
        (70, 10),
        (1999, 10),
    ],
)
def test_sort_and_limit_keeps_first_rows_including_nulls_and_duplicates(
    spark, cap, one_task_rows
):
    rng = Random(0)
    rows = [
        (rng.choice([None, *range(60)]), rng.choice([None, 1, 2])) for _ in range(2000)
    ]
    actual = sort_and_limit(
        make_df(spark, "a int, b int", rows), ["a", "b"], cap, one_task_rows
    )
    assert_rows_equal(actual, sorted(rows, key=nulls_first)[:cap])


def test_exact_percentiles_use_nearest_rank(spark):
    rng = Random(0)
    keys = ["hot"] * 8 + [None, "rare"]
    rows = [
        (rng.choice(keys), rng.randrange(90), rng.randint(1, 3)) for _ in range(400)
    ]
    expected = []
    for key in set(keys):
        values = sorted(v for k, v, weight in rows if k == key for _ in range(weight))
        percentiles = [
            values[-(-percent * len(values) // 100) - 1] for percent in (1, 50, 100)
        ]
        expected.append((key, len(values), sum(values) / len(values), *percentiles))
    df = make_df(spark, "key string, value int, weight int", rows)
    actual = exact_percentiles(
        df, ["key"], "value", "weight", low=1, middle=50, top=100
    )
    assert_rows_equal(actual, expected)


def test_connected_components_handle_long_chains_and_stars(spark):
    nodes = Random(0).sample(range(-100, 1000), 200)
    chain = nodes[:120]
    star = nodes[120:195]
    isolated = nodes[195:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (chain[1], chain[0]),
    ]
    components = [chain, star, *([node] for node in isolated)]
    nodes_df = make_df(spark, "id int", zip(nodes))
    edges_df = make_df(spark, "a int, b int", edges)
    expected = [
        (node, min(members), len(members)) for members in components for node in members
    ]
    actual = with_connected_components(nodes_df, "id", edges_df)
    assert_rows_equal(actual.select("id", "component", "component_size"), expected)


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = Random(0)
    return [
        sorted(rng.sample(range(14), rng.choice([1, 2, 3, 4, 9, 14])))
        for _ in range(25)
    ]


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, "basket bigint, item bigint", rows)


def reference_frequent_itemsets(baskets, size: int, min_support: int) -> list[tuple]:
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )
    return [
        (*itemset, count) for itemset, count in counts.items() if count >= min_support
    ]


@pytest.mark.parametrize(("least", "narrow_items"), [(7, 100), (7, 3), (1, 3)])
def test_frequent_pairs_are_exact_for_small_and_large_baskets(
    spark, baskets, least, narrow_items
):
    actual = frequent_pairs(make_basket_items(spark, baskets), least, narrow_items)
    assert_rows_equal(actual, reference_frequent_itemsets(baskets, 2, least))


def test_frequent_itemsets_are_exact_for_small_and_large_baskets(spark, baskets):
    levels = frequent_itemsets(
        make_basket_items(spark, baskets), 7, ["a", "b", "c"], narrow_items=3
    )
    for size, actual in enumerate(levels, start=2):
        expected = reference_frequent_itemsets(baskets, size, 7)
        assert expected
        assert_rows_equal(actual, expected)


@pytest.mark.parametrize("few_sites", [100, 2])
@pytest.mark.parametrize(
    ("metric", "distance"),
    [(GREAT_CIRCLE, haversine_km), (FLAT_DEGREES, lambda a, b: math.dist(a, b) ** 2)],
)
def test_finds_nearest_site_with_linear_scan_and_spatial_grid(
    spark, metric, distance, few_sites
):
    rng = Random(0)
    random_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    sites = [
        *random_points[:30],
        random_points[0],
        (0.0, 1.0),
        (0.0, -1.0),
        (5.0, 179.9),
    ]
    points = [*random_points, (0.0, 0.0), (5.0, -179.9), (90.0, 0.0)]

    def make_locations_df(coordinates):
        rows = [(i, *lat_lon) for i, lat_lon in enumerate(coordinates)]
        df = make_df(spark, "id bigint, latitude double, longitude double", rows)
        return df.select("id", struct("latitude", "longitude").alias("place"))

    expected = [
        (
            point_id,
            *min(
                (distance(point, site), site_id) for site_id, site in enumerate(sites)
            ),
        )
        for point_id, point in enumerate(points)
    ]
    actual = with_nearest_site(
        make_locations_df(points), make_locations_df(sites), metric, few_sites
    )
    assert_rows_equal(actual.select("id", "distance", "site_id"), expected)


amounts = st.lists(st.integers(1, 2), min_size=1, max_size=3)


@settings(deadline=None, database=None, derandomize=True)
@given(amounts, amounts, st.lists(st.integers(0, 9), min_size=9, max_size=9))
def test_solve_transport_minimizes_total_cost(supply, demand, costs):
    edge_costs = dict(zip(product(range(len(supply)), range(len(demand))), costs))
    supply_units, demand_units = (
        list(Counter(dict(enumerate(side))).elements()) for side in (supply, demand)
    )
    if len(supply_units) <= len(demand_units):
        plans = (zip(supply_units, perm) for perm in permutations(demand_units))
    else:
        plans = (zip(perm, demand_units) for perm in permutations(supply_units))

    flows = solve_transport(supply, demand, list(edge_costs.values()))

    transfers = [(src, dst) for src, dst, units in flows for _ in range(units)]
    assert len(transfers) == min(len(supply_units), len(demand_units))
    assert Counter(src for src, _ in transfers) <= Counter(supply_units)
    assert Counter(dst for _, dst in transfers) <= Counter(demand_units)
    assert sum(map(edge_costs.get, transfers)) == min(
        sum(map(edge_costs.get, plan)) for plan in plans
    )


def test_skew_aware_left_join_keeps_all_matches_and_unmatched_rows(spark):
    lookup_rows = [(1, i) for i in range(2000)] + [(2, 0), (None, 0)]
    lookup_df = make_df(spark, "key int, no int", lookup_rows)
    left_df = make_df(spark, "wanted int", [(1,), (1,), (2,), (3,), (None,)])
    assert has_skewed_keys(lookup_df, "key")
    assert not has_skewed_keys(lookup_df, "no")
    expected = [(1, 1, i) for i in range(2000)] * 2 + [
        (2, 2, 0),
        (3, None, None),
        (None,) * 3,
    ]
    assert_rows_equal(
        skew_aware_left_join(left_df, lookup_df, "key", col("wanted") == col("key")),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_batch_key_filter_prunes_history_with_or_without_broadcast(
    spark, broadcast_bytes
):
    schema = "id bigint, name string"
    batch_keys = [(3, "a"), (6, None), (None, "a")]
    history = make_df(spark, schema, product([None, *range(10)], [None, "a"]))
    key_filter = BatchKeyFilter(
        make_df(spark, schema, batch_keys * 2), ["id", "name"], broadcast_bytes
    )
    assert_rows_equal(key_filter.select(history), batch_keys)
    # Null ids and ids that fall between the batch's ids cannot match in a join.
    assert (
        {(3, "a")}
        <= set(collect_rows(key_filter.narrow(history)))
        <= set(product([3, 6], [None, "a"]))
    )


def test_batch_key_filter_handles_many_keys_across_full_bigint_range(spark):
    hashed_ids = spark.range(70_000).select(xxhash64("id").alias("id"))
    batch = hashed_ids.union(make_df(spark, "id bigint", [(-(2**63),), (2**63 - 1,)]))
    history = batch.union(spark.range(10**6).selectExpr("nullif(id, id)"))
    assert (
        BatchKeyFilter(batch, ["id"], broadcast_bytes=0).narrow(history).count()
        == 70_002
    )


@pytest.mark.parametrize(("keys", "is_broadcast"), [(1000, True), (700_000, False)])
def test_lookup_is_broadcast_only_if_hash_table_is_small(
    spark, configure, keys, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    join_key = xxhash64("id").alias("key")
    lookup_df = materialize_and_broadcast_if_small(
        spark.range(keys).select(join_key, "id"), "lookup"
    )
    actual = spark.range(5).select(join_key).join(lookup_df, "key").select("id")
    assert ("BroadcastHashJoin" in final_plan(actual)) == is_broadcast
    assert_rows_equal(actual, [(i,) for i in range(5)])

"""Minimum-cost flow from senders to receivers, for many small transportation problems at once."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    inline,
    least,
    posexplode,
    size,
    when,
)

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Costs are quantized to this step so that rounding errors are not mistaken for cost reductions.
_COST_STEP = 1e-6


def solve_min_cost_flows(problems: DataFrame, key: str) -> DataFrame:
    """Return one row per used route: the problem's columns, ``sender``, ``receiver`` and ``units``.

    Each problem has a unique ``key`` and the ``supply``, ``demand`` and ``costs`` arrays expected
    by :func:`solve_transport`. With one sender or one receiver, greedily filling the cheapest
    routes is optimal. This is by far the most common case; only the rest go to the solver UDF.
    ``problems`` is read twice and should be materialized.
    """
    use_greedy = (size("supply") == 1) | (size("demand") == 1)
    solve = arrow_udf(
        _solve_batch, "array<struct<sender: int, receiver: int, units: bigint>>"
    )
    solved = problems.filter(~use_greedy).select(
        "*", inline(solve("supply", "demand", "costs"))
    )
    return _solve_greedy(problems.filter(use_greedy), key).unionByName(solved)


def _solve_greedy(problems: DataFrame, key: str) -> DataFrame:
    has_one_sender = size("supply") == 1
    total_units = when(has_one_sender, col("supply")).otherwise(col("demand"))[0]
    capacity = get(
        when(has_one_sender, col("demand")).otherwise(col("supply")), "_route"
    )
    window = Window.partitionBy(key).orderBy("_cost", "_route")
    routes = problems.select(
        "*", posexplode("costs").alias("_route", "_cost")
    ).withColumns(
        {
            "sender": when(has_one_sender, 0).otherwise(col("_route")),
            "receiver": when(has_one_sender, col("_route")).otherwise(0),
            "units": least(
                capacity, total_units - (F.sum(capacity).over(window) - capacity)
            ),
        }
    )
    return routes.filter(col("units") > 0).drop("_route", "_cost")


def _solve_batch(supply: pa.Array, demand: pa.Array, costs: pa.Array) -> pa.Array:
    flows = map(
        solve_transport, supply.to_pylist(), demand.to_pylist(), costs.to_pylist()
    )
    route_type = pa.struct(
        {"sender": pa.int32(), "receiver": pa.int32(), "units": pa.int64()}
    )
    return pa.array(flows, pa.list_(route_type))


def solve_transport(supply, demand, costs):
    """Compute the minimum-cost maximum flow using successive shortest paths.

    ``costs`` is the sender-by-receiver matrix of unit costs, flattened in row-major order.
    Returns ``(sender, receiver, units)`` for each route with nonzero flow, using 0-based indices.
    """
    supply = np.array(supply, dtype=np.int64)
    demand = np.array(demand, dtype=np.int64)
    cost = np.rint(np.reshape(costs, (len(supply), len(demand))) / _COST_STEP)
    flow = np.zeros(cost.shape, dtype=np.int64)
    while supply.any() and demand.any():
        forward_edges, reverse_edges = _find_augmenting_path(cost, flow, supply, demand)
        sender = forward_edges[-1][0]
        receiver = forward_edges[0][1]
        units = min(
            supply[sender], demand[receiver], *(flow[edge] for edge in reverse_edges)
        )
        for edge in forward_edges:
            flow[edge] += units
        for edge in reverse_edges:
            flow[edge] -= units
        supply[sender] -= units
        demand[receiver] -= units
    return [(int(s), int(r), int(flow[s, r])) for s, r in np.argwhere(flow)]


def _find_augmenting_path(cost, flow, supply, demand):
    """Return the forward and reverse edges of the cheapest augmenting path, receiver end first.

    Uses Bellman-Ford: receivers are reached by any edge, senders by reversing an edge with flow.
    """
    sender_dist = np.where(supply > 0, 0.0, np.inf)
    receiver_dist = np.full(len(demand), np.inf)
    prev_receiver = np.full(len(supply), -1)
    prev_sender = np.full(len(demand), -1)
    while True:
        forward_dist = sender_dist[:, None] + cost
        improved = forward_dist.min(axis=0) < receiver_dist
        prev_sender[improved] = forward_dist.argmin(axis=0)[improved]
        receiver_dist = forward_dist.min(axis=0)
        reverse_dist = np.where(flow > 0, receiver_dist - cost, np.inf)
        improved = reverse_dist.min(axis=1) < sender_dist
        if not improved.any():
            break
        prev_receiver[improved] = reverse_dist.argmin(axis=1)[improved]
        sender_dist[improved] = reverse_dist.min(axis=1)[improved]

    forward_edges, reverse_edges = [], []
    receiver = np.where(demand > 0, receiver_dist, np.inf).argmin()
    while receiver >= 0:
        sender = prev_sender[receiver]
        forward_edges.append((sender, receiver))
        receiver = prev_receiver[sender]
        if receiver >= 0:
            reverse_edges.append((sender, receiver))
    return forward_edges, reverse_edges

"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in the longest path, the edge count never grows, and no
step collects a node's neighbours or a component's members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ordermill.operators.joins import prepare_for_skew_join
from ordermill.storage import materialize


def with_connected_components(
    nodes: DataFrame, key: str, edges: DataFrame
) -> DataFrame:
    """Add ``component`` (its smallest key) and ``component_size`` to nodes with unique keys.

    ``edges`` has two columns of node keys. An isolated node forms its own component.
    """
    assignments = _contract_to_stars(edges).toDF(key, "component")
    sizes = assignments.groupBy("component").agg(
        (count("*") + 1).alias("component_size")
    )
    return (
        nodes.join(assignments, key, "left")
        .withColumn("component", coalesce("component", key))
        .join(prepare_for_skew_join(sizes, "component"), "component", "left")
        .fillna(1, "component_size")
    )


def _contract_to_stars(input_edges: DataFrame) -> DataFrame:
    """Iterate until each edge links a node (``high``) to its component's minimum node (``low``)."""
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") > col("low")), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "least")
    return edges.join(
        prepare_for_skew_join(min_neighbours, endpoint_col), endpoint_col, "left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", least("low", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of those neighbours."""
    child = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    new_edges = _with_min_neighbour(edges, "high").select(child, "least")
    return new_edges.toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    violates_star = (count("*") > 1) & (F.max("is_high") == 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )

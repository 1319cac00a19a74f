"""Hamming-distance similarity join of 64-bit fingerprints by anchor points (Afrati et al., 2012).

The anchors form a covering code: every word is within the covering radius of one, its home anchor.
Any word within ``t`` bits of it is then within radius + ``t`` of that anchor. Each fingerprint
therefore probes every anchor in that range and is compared with the fingerprints assigned to it.

A single code over all 64 bits would need thousands of probes per fingerprint. But two fingerprints
within four bits differ by at most two in their first half or by at most one in their second, so
each half is covered separately. The code is the Hamming code of length 31 with one free bit: 2**27
anchors, with covering radius 1. A pair only needs comparing at the larger of its two home anchors,
which leaves 94 probes on average at distance 4. About 1 in 700,000 unrelated pairs is compared.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from ordermill.operators.joins import materialize_and_broadcast_if_small

HALF_BITS = 32
COVERING_RADIUS = 1
MAX_SUPPORTED_DISTANCE = 7

# Target fingerprints per comparison tile, and the maximum salt values (lanes) per anchor.
TILE_SIZE = 128
MAX_LANES = 1024


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges spanning each connected component of near-duplicate ``fingerprint`` values.

    Every pair of distinct values within ``max_distance`` bits is found, but each task emits only a
    spanning forest of its pairs, so the edge count is linear in cluster size rather than quadratic.
    Skewed anchors are salted: each ``lane`` gets all of the anchor's tiles and some of its probes.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_SUPPORTED_DISTANCE} bits"
        )
    halves = _split_fingerprints(fingerprints)
    assignments = halves.select(col("home").alias("anchor"), "fingerprint")
    tile_counts = assignments.groupBy("anchor").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_anchors = materialize_and_broadcast_if_small(
        tile_counts.filter(col("tiles") > 1), "crowded"
    )
    num_tiles = coalesce("tiles", lit(1))
    salt_hash = xxhash64("fingerprint")
    num_salts = least(num_tiles, lit(MAX_LANES))

    replicated_tiles = (
        assignments.join(skewed_anchors, "anchor", "left")
        .groupBy("anchor", "tiles", pmod(salt_hash, num_tiles))
        .agg(collect_list("fingerprint").alias("residents"))
        .select(
            "anchor",
            explode(sequence(lit(0), num_salts - 1)).alias("lane"),
            "residents",
        )
    )
    flip_masks = broadcast(_anchor_flip_masks(fingerprints.sparkSession, max_distance))
    probes = (
        halves.join(flip_masks, ["half", "syndrome"])
        .withColumn("anchor", col("word").bitwiseXOR(col("flips")))
        .filter(col("anchor") >= col("home"))
        .join(skewed_anchors, "anchor", "left")
        .select("anchor", pmod(salt_hash, num_salts).alias("lane"), "fingerprint")
    )
    join_key = (col("anchor") * MAX_LANES + col("lane")).alias("place")
    candidates = probes.select(join_key, "fingerprint").join(
        replicated_tiles.select(join_key, "residents"), "place"
    )
    compare = partial(_compare_fingerprints, max_distance=max_distance)
    return candidates.drop("place").mapInArrow(
        compare, "fingerprint bigint, linked bigint"
    )


def _split_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return a row per fingerprint half: a ``word`` tagged by ``half``, and its ``home`` anchor."""
    half = col("half").cast("bigint")
    bits = when(half == 0, col("fingerprint")).otherwise(
        shiftright("fingerprint", HALF_BITS)
    )
    word = bits.bitwiseAND(2**HALF_BITS - 1) + shiftleft(half, HALF_BITS)
    correction_mask = expr("if(syndrome = 0, 0L, shiftleft(1L, syndrome))")
    return (
        fingerprints.withColumn("half", explode(lit([0, 1])))
        .withColumn("word", word)
        .withColumn("syndrome", _syndrome(col("word")))
        .withColumn("home", col("word").bitwiseXOR(correction_mask))
    )


def _syndrome(word: Column) -> Column:
    """XOR the set bits' positions: 0 for an anchor, else the bit to flip to get the home anchor."""
    syndrome = lit(0)
    for weight in (1, 2, 4, 8, 16):
        parity_mask = sum(
            1 << position for position in range(HALF_BITS) if position & weight
        )
        syndrome += bit_count(word.bitwiseAND(parity_mask)).bitwiseAND(1) * weight
    return syndrome


def _anchor_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks (``flips``) that map a word to the anchors it must probe, by syndrome.

    There are 6,018 masks at distance 4, and 82,898 at the maximum supported distance.
    """
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    flip_masks = [
        {
            "half": half,
            "syndrome": reduce(xor, bits, 0),
            "flips": sum(1 << bit for bit in bits),
        }
        for half, threshold in enumerate(thresholds)
        for count in range(COVERING_RADIUS + threshold + 1)
        for bits in combinations(range(HALF_BITS), count)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(flip_masks))


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["residents"]
        candidates = tiles.flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), tiles.value_lengths().to_numpy()
        )
        is_match = (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        )
        forest = _spanning_forest(np.stack([probes[is_match], candidates[is_match]]))
        yield pa.record_batch(forest, names=["fingerprint", "linked"])


def _spanning_forest(pairs: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    left, right = endpoints.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*roots), np.minimum(*roots))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return [nodes[is_child], nodes[root[is_child]]]

"""Detect near duplicates by the Hamming distance of SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lower, lpad, struct
from xxhash import xxh64_intdigest

from ordermill.llm.anchor_points import find_near_duplicate_edges
from ordermill.llm.frames import join_results, document_key, read_corpus
from ordermill.llm.tasks import apply_row_udf, utf8
from ordermill.operators.components import with_connected_components
from ordermill.operators.joins import (
    materialize_and_broadcast_if_small,
    prepare_for_skew_join,
)
from ordermill.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a signed integer.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, including duplicates. Text shorter than
    ``shingle_words`` forms a single shingle, and text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_row_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint", utf8()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, dropping other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ID in the connected component, and is null only if all its IDs
    are null. Texts with no words share a fingerprint and therefore a group, as do duplicate rows.
    Long texts are not truncated, and empty input returns no rows.
    """
    groups = _groups(docs, shingle_words, max_distance)
    return groups.select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the :func:`near_duplicate_groups` to the one row with the smallest ID.

    Null IDs sort last, and ties are broken by text hash. The schema is unchanged.
    """
    doc_counts = (
        _groups(docs, shingle_words, max_distance).groupBy("document", "keeper").count()
    )
    is_canonical = col("document") == col("keeper")
    duplicates = doc_counts.filter(~is_canonical | (col("count") > 1)).select(
        "document", is_canonical.alias("stays")
    )
    duplicates = materialize_and_broadcast_if_small(duplicates, "surplus")
    unique_docs = join_results(
        docs, document_key(), duplicates.select("document"), "left_anti"
    )
    duplicate_canonical_keys = duplicates.filter("stays").select("document")
    if duplicate_canonical_keys.isEmpty():
        return unique_docs
    canonical_copies = join_results(
        docs, document_key(), duplicate_canonical_keys, "left_semi"
    )
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and canonical document (``keeper``)."""
    fingerprints = docs.select(document_key(), simhash(shingle_words)).toDF(
        "document", "fingerprint"
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    # Deduplicate fingerprints so that identical texts enter the search only once.
    sort_key = struct(isnull("document.doc_id").alias("unnamed"), "document")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct")
    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = with_connected_components(distinct_fingerprints, "fingerprint", edges)
    canonical_docs = components.groupBy("component").agg(
        F.min("first")["document"].alias("keeper")
    )
    canonical_lookup = components.join(
        prepare_for_skew_join(canonical_docs, "component"), "component"
    )
    return fingerprints.join(
        canonical_lookup.select("fingerprint", "keeper"), "fingerprint"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

"""Tests for SimHash fingerprints and anchor-point matching against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from ordermill.llm.anchor_points import find_near_duplicate_edges
from ordermill.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    run_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus_folder,
    corpus_rows,
    make_documents,
    random_text,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_near_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_corpus_fingerprints_and_groups_match_reference(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in corpus_rows()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = reference_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(run_near_duplicates(spark, corpus_folder()), expected)


def test_fingerprints_of_short_and_edge_case_texts_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "A b", "a b c d", "a b c d e", "a " * 300 + "b"]
    actual = collect_rows(near_duplicate_groups(make_documents(spark, texts)))
    assert [row[1] for row in actual] == [
        signed(reference_fingerprint(text)) for text in texts
    ]
    assert [row[2] for row in actual[:4]] == [0, 0, 0, 3]


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 99), (1, 99), (4, 99), (4, 2), (5, 99)]
)
def test_anchor_point_components_match_all_pairs_comparison(spark, distance, tile_size):
    rng = random.Random(distance)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(400):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        values |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    values |= {rng.getrandbits(22) << 32 | 1 << rng.randrange(4) for _ in range(150)}
    values = list(map(signed, values))

    fingerprints_df = make_df(spark, "fingerprint bigint", zip(values))
    edges = collect_rows(
        find_near_duplicate_edges(fingerprints_df, distance, tile_size)
    )

    assert reference_components(values, edges) == reference_components(
        values, reference_near_pairs(values, distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    values = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = collect_rows(
        find_near_duplicate_edges(make_df(spark, "fingerprint bigint", zip(values)), 4)
    )
    assert len(set(reference_components(values, edges).values())) == 1
    assert len(edges) < 30 * len(values) < len(reference_near_pairs(values, 4)) / 30


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = random_text(1, 3000)
    other_text = random_text(2, 50)
    null_id_text = random_text(3, 50)
    rows = [
        (5, long_text),
        (None, long_text),
        (3, f"{long_text} more"),
        (9, long_text.upper()),
    ]
    rows += [
        (7, other_text),
        (7, other_text),
        (None, null_id_text),
        (None, null_id_text),
        (8, None),
        (6, ""),
    ]
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    assert_rows_equal(
        deduped_df,
        [(3, f"{long_text} more"), (7, other_text), (None, null_id_text), (6, "")],
    )

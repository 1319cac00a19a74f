"""Test that packing places every token exactly once, with little padding and an optimal fit."""

import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import packing, tokenization
from ordermill.llm.packing import (
    packed_pieces,
    packing_manifest,
    place_pieces,
    run_packing,
    build_training_sequences,
)
from ordermill.llm.packing_plan import fit_repeats, plan_layouts
from ordermill.llm.tokenization import Vocabulary, token_ids, word_vocabulary
from ordermill.operators import joins
from ordermill.session import INITIAL_PARTITIONS
from ordermill.storage import configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus_folder,
    corpus_rows,
    make_documents,
    random_text,
)
from tests.support import assert_tables_equal, make_df, collect_records, collect_rows

TOKENIZER_EDGE_CASES = [
    "It's 3.5, OK?! a., b...",
    "<|endoftext|>. <|ENDOFTEXT|>",
    "J̌. É a;̸",
]


def reference_token_ids(texts, vocabulary=None) -> list[bytes]:
    vocabulary = vocabulary or word_vocabulary()
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, vocabulary.end_id], "<u4").tobytes() for ids in encoded]


def test_packs_entire_corpus_with_little_padding(spark):
    rows = corpus_rows()
    encoded = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_token_ids(row["text"] for row in rows),
        )
    )
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in collect_records(run_packing(spark, corpus_folder())):
        ids, start, length = encoded[piece["doc_id"]], piece["start"], piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(ids[4 * start : 4 * (start + length)])
        assert piece["doc_tokens"] == len(ids) // 4
        by_doc[piece["doc_id"]].append((start, length))
        by_sequence[piece["sequence_id"]].append((piece["offset"], length))

    def contiguous_size(pieces: list[tuple[int, int]]) -> int:
        starts, lengths = zip(*sorted(pieces))
        assert starts == (0, *accumulate(lengths))[:-1]
        return sum(lengths)

    assert all(
        4 * contiguous_size(by_doc[doc_id]) == len(ids)
        for doc_id, ids in encoded.items()
    )
    sizes = [contiguous_size(by_sequence[i]) for i in range(len(by_sequence))]
    assert max(sizes) <= 2048
    assert sum(sizes) > 0.99 * 2048 * len(sizes)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "a " * 31,
        "a " * 32,
        *(random_text(n, n) for n in range(40)),
    ]
    pieces = defaultdict(dict)
    packed = packed_pieces(make_documents(spark, texts), word_vocabulary(), 32)
    for sequence in collect_records(build_training_sequences(packed, 32, pad_id=7)):
        num_tokens = sum(piece["length"] for piece in sequence["pieces"])
        assert sequence["ids"][4 * num_tokens :] == b"\x07\x00\x00\x00" * (
            32 - num_tokens
        )
        for offset, doc_id, start, length in map(dict.values, sequence["pieces"]):
            pieces[doc_id][start] = sequence["ids"][4 * offset : 4 * (offset + length)]
    restored = [
        b"".join(map(pieces[i].get, sorted(pieces[i]))) for i in range(len(texts))
    ]
    assert restored == reference_token_ids(texts)


@pytest.mark.parametrize("sizing", [{}, {INITIAL_PARTITIONS: 13}])
def test_token_ids_are_not_shuffled_when_placements_are_too_large_to_broadcast(
    spark, monkeypatch, capsys, sizing
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs = make_documents(spark, [random_text(i, i) for i in range(40)])
    with configured(spark, sizing | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        packed_pieces(docs, word_vocabulary(), 32).explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs
    assert not [columns for columns in exchange_inputs if "ids#" in columns]


def test_placements_match_manifest_across_blocks_without_leaking_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 8)
    docs = make_documents(spark, [random_text(i, i) for i in range(60)]).repartition(3)
    tables_before = spark.catalog.listTables("default")
    packed = packed_pieces(docs, word_vocabulary(), 32)
    assert spark.catalog.listTables("default") == tables_before
    assert_tables_equal(
        packed.drop("ids"), packing_manifest(docs, word_vocabulary(), 32)
    )
    assert all(
        zlib.crc32(piece["ids"]) == piece["ids_crc32"]
        for piece in collect_records(packed)
    )


def test_worker_cache_eviction_does_not_change_token_ids(spark, monkeypatch, configure):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    texts = [random_text(i % 3, 20) for i in range(9)]
    ids_col = token_ids(spark, word_vocabulary())
    result = make_documents(spark, texts).coalesce(1).select("doc_id", ids_col)
    assert collect_rows(result) == list(enumerate(reference_token_ids(texts)))


def test_whitespace_sensitive_tokenizer_requires_whole_text_encoding(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]
    vocabulary = Vocabulary(path, end_id=50256)
    result = make_documents(spark, texts).select("doc_id", token_ids(spark, vocabulary))
    assert collect_rows(result) == list(
        enumerate(reference_token_ids(texts, vocabulary))
    )
    with pytest.raises(ValueError, match="word by word"):
        token_ids(spark, Vocabulary(path, end_id=50256, by_word=True))


def test_placements_do_not_depend_on_partitioning(spark):
    docs = make_documents(spark, ["a " * (i % 3 * 9) for i in range(300)])
    manifests = (
        packing_manifest(df, word_vocabulary(), 32)
        for df in (docs, docs.repartition(5))
    )
    assert_tables_equal(*manifests)


def test_rejects_oversized_or_null_length_pieces(spark):
    pieces = make_df(
        spark, "doc_id bigint, start bigint, length bigint", [(1, 0, 9), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(pieces, 8)


@settings(deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=12, max_size=12))
def test_fit_repeats_satisfies_kkt_optimality_conditions(counts):
    triples = combinations_with_replacement(range(13), 3)
    combinations = np.array([triple for triple in triples if sum(triple) == 12])
    target = np.array([0, *counts], float)
    weights = np.arange(13) / 12
    matrix = np.array(
        [weights * np.bincount(triple, minlength=13) for triple in combinations]
    ).T
    repeats = fit_repeats(combinations, target, weights)
    gradient = matrix.T @ (matrix @ repeats - weights * target)
    assert repeats.min() >= 0
    assert gradient.min() > -1e-4
    assert np.abs(gradient * repeats).max() < 1e-3


@settings(deadline=None, max_examples=40)
@given(
    st.integers(1, 700), st.dictionaries(st.integers(0, 699), st.integers(1, 10**12))
)
def test_plan_places_every_piece_exactly_once(window, counts):
    histogram = {length % window + 1: count for length, count in counts.items()}
    placed = Counter()
    for padding, runs, repeats in plan_layouts(histogram, window):
        assert (
            padding
            == window - sum(length * num_pieces for length, num_pieces in runs)
            >= 0
        )
        for length, num_pieces in runs:
            placed[length] += num_pieces * repeats
    assert placed == histogram


@pytest.mark.parametrize(
    ("histogram", "sequences"),
    [
        ({768: 1000, 640: 2000}, 1000),
        ({1: 2048 * 50}, 50),
        ({256: 8000}, 1000),
        ({2048: 3}, 3),
    ],
)
def test_plan_fills_sequences_even_where_longest_first_or_depth_three_fails(
    histogram, sequences
):
    assert sum(layout.repeats for layout in plan_layouts(histogram, 2048)) == sequences

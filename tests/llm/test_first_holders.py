"""Test the first-occurrence lookup for array-batched seeds against a dict-based reference."""

import random
from collections import defaultdict

import numpy as np

from ordermill.llm import first_holders
from ordermill.storage import glob, scratch_scope, new_scratch_path
from tests.support import assert_rows_equal, make_df


def test_finds_first_occurrences_across_blocks_buckets_and_passes(spark, monkeypatch):
    monkeypatch.setattr(first_holders, "BLOCK_WORDS", 200)
    monkeypatch.setattr(first_holders, "BUCKET_SEEDS", 50)
    rng = random.Random(0)
    occurrences = defaultdict(list)
    ids = [2**63 - 1, -(2**63), *rng.choices(range(-20, 60), k=100)]
    texts = [(doc_id, rng.choices(range(1500), k=rng.randrange(40))) for doc_id in ids]
    for doc_id, words in texts:
        for pos, word in enumerate(words):
            occurrences[word].append((doc_id, pos))
    rows = [(doc_id, 0, " ".join(map(str, words)).encode()) for doc_id, words in texts]

    def to_rows(doc_id, text_hash, words, *arrays):
        return [(doc_id, *row) for row in zip(*(values.tolist() for values in arrays))]

    result = first_holders.map_shared_seeds(
        make_df(spark, "doc_id bigint, text_hash bigint, text binary", rows),
        lambda words: (words.astype(np.int64), np.arange(len(words))),
        to_rows,
        "doc_id bigint, at int, holder_id bigint, holder_at int",
    )

    shared = (locs for locs in occurrences.values() if min(locs)[0] < max(locs)[0])
    assert_rows_equal(result, [(*loc, *min(locs)) for locs in shared for loc in locs])


def test_deletes_block_files_after_each_pass(spark, monkeypatch):
    monkeypatch.setattr(first_holders, "BLOCK_WORDS", 10)
    monkeypatch.setattr(first_holders, "BUCKET_SEEDS", 10)
    docs = spark.range(0, 40, 1, 20).selectExpr(
        "id doc_id", "id text_hash", "binary('a b') text"
    )
    callbacks = lambda words: (
        words.astype(np.int64),
        np.arange(2),
    ), lambda doc_id, *_: [(doc_id,)]
    doc_ids, file_counts = [], []
    with scratch_scope(spark):
        scratch_dir = new_scratch_path(spark, "any").rpartition("/")[0]
        for chunk in first_holders._map_in_chunks(docs, *callbacks, "doc_id bigint"):
            doc_ids += [doc_id for (doc_id,) in chunk.collect()]
            file_counts.append(len(glob(spark, scratch_dir, "*-blocks-*/*/*.parquet")))
    assert sorted(doc_ids) == list(range(40))
    assert file_counts[0] > file_counts[1] > file_counts[2] > file_counts[3]

"""Test that winnowing finds exactly the same matching windows as a brute-force search."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import split

from ordermill.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    run_decontamination,
    winnow,
)
from ordermill.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    corpus_folder,
    run_reference_query,
    make_documents,
    random_text,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    final_plan,
    make_df,
    write_exports,
)


def make_benchmark(spark, *items):
    return make_df(spark, "item_id bigint, text string", items)


def test_corpus_matches_reference_query_without_python_udfs(spark):
    result = run_decontamination(spark, corpus_folder())
    assert_tables_equal(result, run_reference_query("contamination", corpus_folder()))
    assert not any(
        keyword in final_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_repetitive_texts_and_varied_item_lengths_match_reference_query(
    spark, tmp_path, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(broadcast_bytes)

    def make_text(num_words: int) -> str:
        separators = rng.choices([" ", ", ", "_"], k=num_words)
        return "".join(rng.choice("aAbéÉ") + sep for sep in separators)

    items = [*map(make_text, [*range(2, 14), 30]), "a " * 12, *EDGE_CASE_TEXTS]
    texts = [
        make_text(40) + (item or "") + " " + make_text(i % 3)
        for i, item in enumerate(items)
    ]
    texts += [*items, make_text(3000), "a " * 9, "a " * 50]
    data_dir = write_exports(
        tmp_path,
        documents=pa.table({"doc_id": range(len(texts)), "text": texts}),
        benchmark=pa.table({"item_id": range(len(items)), "text": items}),
    )
    assert_tables_equal(
        run_decontamination(spark, data_dir),
        run_reference_query("contamination", data_dir),
    )


def test_extends_hits_to_full_spans_and_ignores_nine_word_overlap(spark):
    words = random_text("item", 30).split()
    doc_parts = [
        random_text(1, 5),
        *words[:14],
        random_text(2, 3),
        *map(str.upper, words[20:]),
    ]
    docs = make_documents(spark, [" ".join(doc_parts), " ".join(words[3:12])])
    items = make_benchmark(
        spark, (7, " ".join(words)), (7, " ".join(words)), (None, " ".join(words))
    )

    marked = index_by_id(mark_contamination(docs, items))

    assert marked[0]["hit_spans"] == [{"start": 5, "end": 19}, {"start": 22, "end": 32}]
    assert (marked[0]["n_hit"], marked[0]["item_ids"]) == (24, [7])
    assert (marked[1]["contaminated"], marked[1]["hit_spans"]) == (False, [])
    assert_rows_equal(drop_contaminated(docs, items).select("doc_id"), [(1,)])
    assert drop_contaminated(docs, make_benchmark(spark)).count() == 2


def test_template_shared_by_all_items_does_not_cause_join_explosion(spark):
    """Emitting one row per matched word and benchmark item would produce over a billion rows."""
    template = random_text("template", 30)
    items = make_benchmark(
        spark, *((i, f"{template} {random_text(i, 10)}") for i in range(1000))
    )
    docs = make_documents(
        spark, [f"{template} and " * 5000, random_text(7, 10), random_text("clean", 50)]
    )

    marked = mark_contamination(docs, items).select("doc_id", "n_hit", "item_ids")

    assert_rows_equal(
        marked, [(0, 150_000, list(range(1000))), (1, 10, [7]), (2, 0, [])]
    )


def test_fingerprints_are_sparse_but_cover_every_window(spark):
    words_df = make_documents(spark, [random_text(0, 5000)]).select(
        split("text", " ").alias("words")
    )
    positions = sorted(pos for (pos,) in winnow(words_df, 10, 5).select("at").collect())
    assert (
        max(curr - prev for prev, curr in zip([-1, *positions], [*positions, 4996]))
        <= 6
    )
    assert len(positions) / 5000 == pytest.approx(2 / 7, abs=0.02)

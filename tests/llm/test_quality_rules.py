"""Tests for quality metrics against a brute-force reference, and per-host boilerplate removal."""

import re
from collections import Counter

from ordermill.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityLimits,
    apply_quality_rules,
    run_quality_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    corpus_folder,
    corpus_rows,
    random_text,
)
from tests.support import assert_rows_equal, make_df


def make_documents_with_source(spark, rows):
    return make_df(spark, "doc_id bigint, source string, text string", rows)


def reference_metrics(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(re.search(word_pattern, line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_corpus_metrics_match_reference_and_most_valid_documents_are_kept(spark):
    actual = run_quality_rules(spark, corpus_folder()).toArrow()
    expected = [
        (row["doc_id"], *reference_metrics(row["text"])) for row in corpus_rows()
    ]
    assert_rows_equal(
        actual.select(["doc_id", *METRIC_COLUMNS, "base_failed"]), expected
    )
    outcome_counts = Counter(
        (row["base_failed"], row["kept"]) for row in actual.to_pylist()
    )
    assert outcome_counts[True, True] == 0
    assert outcome_counts[False, False] < 0.02 * outcome_counts[False, True]


def test_edge_case_metrics_match_reference(spark):
    ngram = random_text(0, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        "<a>\n<a>\n<a>\r\n \n \n<a>",
    ]
    actual = apply_quality_rules(
        make_documents_with_source(spark, [(i, str(i), t) for i, t in enumerate(texts)])
    )
    expected = [(i, text, *reference_metrics(text)) for i, text in enumerate(texts)]
    assert_rows_equal(
        actual.select("doc_id", "clean_text", *METRIC_COLUMNS, "base_failed"), expected
    )


def test_boilerplate_is_removed_only_from_hosts_that_repeat_it(spark):
    def make_page(doc_id: int, host: str | None, *lines: str) -> tuple:
        return doc_id, host, "\n".join([random_text(doc_id, 25), "}", *lines])

    rows = [
        make_page(i, "big", f"Page {i % 9} of Shop!", "on ten" * (i < 10))
        for i in range(11)
    ]
    rows += [make_page(i, "big") for i in range(11, 40)]
    rows += [make_page(i, None, "PAGE 1  of shop") for i in range(40, 43)]
    rows += [make_page(43, "small", *["page 1 of shop"] * 20)] * 20

    actual = index_by_id(
        apply_quality_rules(make_documents_with_source(spark, rows)).distinct()
    )

    cleaned_ids = {doc_id for doc_id, row in actual.items() if row["removed_lines"]}
    assert cleaned_ids == {*range(11), 40, 41, 42}
    assert actual[0]["clean_text"] == f"{random_text(0, 25)}\n}}\non ten"
    assert all(
        (actual[i]["removed_words"], actual[i]["kept"]) == (4, True)
        for i in cleaned_ids
    )


def test_documents_that_are_mostly_boilerplate_are_rejected(spark):
    footer = random_text("footer", 30)
    rows = [
        (n_words, "host", f"{random_text(n_words, n_words)}\n{footer}")
        for n_words in (0, 19, 29, 30)
    ]
    actual = apply_quality_rules(make_documents_with_source(spark, rows)).select(
        "doc_id", "depleted", "kept"
    )
    assert_rows_equal(
        actual,
        [(0, True, False), (19, True, False), (29, True, False), (30, False, True)],
    )
    lenient_df = apply_quality_rules(
        make_documents_with_source(spark, rows),
        limits=QualityLimits(removed_percent=100),
    )
    assert_rows_equal(lenient_df.filter("kept").select("doc_id"), [(29,), (30,)])

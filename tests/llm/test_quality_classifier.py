"""Test the quality classifier on held-out labels, and the shrinkage of host and path priors."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ordermill.llm.frames import read_corpus
from ordermill.llm.quality_classifier import (
    MAX_PRIOR_STRENGTH,
    Site,
    classify_quality,
    prior_strength,
    parse_site,
    with_site_priors,
)
from ordermill.llm.text_classifier import train_classifier
from tests.llm.corpora import index_by_id, corpus_folder, corpus_rows, make_documents
from tests.support import assert_rows_equal, make_df, collect_records


class StubClassifier:
    """Classifier stub that parses each document's text as its evidence score."""

    prior_log_odds = 0.0

    def evidence(self):
        return col("text").try_cast("double")


def test_predicts_held_out_labels_from_bounded_training_sample(spark):
    docs, labels = (
        read_corpus(spark, corpus_folder(), name) for name in ("documents", "labels")
    )
    classifier = train_classifier(
        docs, labels.filter("doc_id % 3 > 0"), training_rows=250
    )
    result = index_by_id(
        classify_quality(docs, classifier, Site("source", "lang")).drop("text")
    )
    held_out = [row for row in corpus_rows("labels") if row["doc_id"] % 3 == 0]
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        predictions = [
            result[row["doc_id"]]["kept"] for row in held_out if row["quality"] == label
        ]
        assert predictions.count(bool(label)) >= min_recall * len(predictions)


def test_site_prior_decides_borderline_texts_but_does_not_override_strong_evidence(
    spark,
):
    site_rows = [("good", "a", "5")] * 40 + [("bad", "a", "-5")] * 40
    site_rows += [("mixed", "news", "5"), ("mixed", "ads", "-5")] * 40
    cases = {
        ("good", "a", "0"): True,
        ("good", "unseen", "-0.1"): True,
        ("good", "a", "-9"): False,
        ("bad", "a", "1"): False,
        ("bad", "a", "9"): True,
        ("mixed", "news", "0"): True,
        ("mixed", "ads", "0"): False,
        (None, None, "2"): True,
        ("good", "a", None): False,
    }
    rows = [(i, *row) for i, row in enumerate([*cases, *site_rows])]
    docs = make_df(spark, "doc_id bigint, host string, path string, text string", rows)
    result = index_by_id(classify_quality(docs, StubClassifier(), Site("host", "path")))
    assert [result[i]["kept"] for i in range(len(cases))] == list(cases.values())


def test_site_priors_are_leave_one_out_and_shrink_sparse_sites(spark):
    sizes = {"lone": 1, "few": 4, "many": 200}
    rows = [(host, "p", 0.1) for host, size in sizes.items() for _ in range(size)]
    rows += [(f"other {i}", "p", 0.5 + i / 50) for i in range(20) for _ in range(50)]
    scored = make_df(spark, "host string, path string, text_score double", rows)
    priors = {
        row["host"]: row["host_prior"]
        for row in collect_records(with_site_priors(scored))
    }
    global_prior = (sum(row[2] for row in rows) + 1) / (len(rows) + 2)
    assert priors["lone"] == pytest.approx(global_prior)
    assert 0.1 < priors["many"] < 0.12 < priors["few"] < global_prior


def test_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)

    def estimate_strength(rates) -> float:
        counts = zip(sizes.tolist(), rng.binomial(sizes, rates).astype(float).tolist())
        return prior_strength(make_df(spark, "n bigint, good double", counts), lit(""))

    assert estimate_strength(rng.beta(14, 6, len(sizes))) == pytest.approx(20, rel=0.1)
    assert 1000 < estimate_strength(0.7) <= MAX_PRIOR_STRENGTH


@pytest.mark.parametrize("labels", [[], [(0, 1), (0, None), (None, 0), (99, 0)]])
def test_keeps_all_non_blank_texts_when_a_label_class_is_missing(spark, labels):
    docs = make_documents(spark, ["some words", "$$$", " "])
    classifier = train_classifier(
        docs, make_df(spark, "doc_id bigint, quality int", labels)
    )
    result = classify_quality(docs, classifier, Site(lit("host"), lit("path")))
    assert_rows_equal(
        result.select("doc_id", "kept"), [(0, True), (1, True), (2, False)]
    )


def test_parse_site_extracts_host_and_top_level_directory(spark):
    sites = {
        "https://WWW.Example.org:8080/en/a/b?x=/y/": ("example.org", "en"),
        "http://blog.example.com/page.html": ("blog.example.com", ""),
        "no url": (None, None),
    }
    assert_rows_equal(
        make_df(spark, "url string", zip(sites)).select(*parse_site("url")),
        sites.values(),
    )

"""Test seeded, bounded edit-distance matching against brute-force search, with synthetic typos."""

import random
import re

import pytest

from ordermill.llm.license_scan import (
    BASE_NOTICES,
    NOTICES,
    run_license_scan,
    scan_licenses,
)
from tests.llm.corpora import (
    index_by_id,
    corpus_folder,
    corpus_rows,
    make_documents,
    levenshtein,
)
from tests.support import assert_rows_equal


def split_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def test_corpus_scan_matches_brute_force_search(spark):
    def build_expected_row(doc_id: int, words: list[str]) -> tuple:
        matches = [
            (pos, label)
            for phrase, label in BASE_NOTICES.items()
            for phrase_words in [phrase.split()]
            for pos in range(len(words))
            if words[pos : pos + len(phrase_words)] == phrase_words
        ]
        starts = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        bounds = min(starts, default=None), max(starts, default=None)
        return doc_id, len(words), len(matches), *bounds, ",".join(labels)

    result = run_license_scan(spark, corpus_folder()).toArrow()
    expected = [
        build_expected_row(row["doc_id"], split_words(row["text"]))
        for row in corpus_rows()
    ]
    assert_rows_equal(result.drop(["labels", "score"]), expected)
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] <= 1) == bool(row["labels"])


def test_finds_all_notices_within_max_edits_and_reports_distance(spark):
    rng, cases = random.Random(0), []
    for phrase in list(NOTICES) * 25:
        chars = list(phrase)
        for _ in range(rng.randint(0, len(phrase) // 10 + 1)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "é", " ", "e"])
        prefix = rng.choice(["", "a "])
        suffix = rng.choice(["", " 2"])
        cases.append((phrase, prefix + "".join(chars) + suffix))

    result = index_by_id(
        scan_licenses(make_documents(spark, [text for _, text in cases]))
    )

    for doc_id, (phrase, text) in enumerate(cases):
        words = split_words(text)
        spans = {" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b)}
        distances = [
            levenshtein(phrase, span)
            for span in spans
            if abs(len(span) - len(phrase)) < 6
        ]
        min_edits = min(
            [edits for edits in distances if edits <= len(phrase) // 10], default=None
        )
        reported = [
            hit["edits"] for hit in result[doc_id]["notices"] if hit["phrase"] == phrase
        ]
        assert min(reported, default=None) == min_edits, text


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 é: the APACHE\r\n -Lisense; submit license. MIT license, mit_license (CC BY-NC)"
    (result,) = index_by_id(scan_licenses(make_documents(spark, [text]))).values()
    assert [
        (n["word"], text[n["start"] : n["end"]], n["edits"]) for n in result["notices"]
    ] == [
        (3, "APACHE\r\n -Lisense", 1),
        (7, "MIT license", 0),
        (9, "mit_license", 0),
        (11, "CC BY", 0),
        (11, "CC BY-NC", 0),
    ]
    assert (result["licenses"], result["score"]) == (
        ["apache", "cc-by", "cc-by-nc", "mit"],
        1,
    )


def test_accepts_custom_notices_only_if_they_contain_words(spark):
    docs = make_documents(spark, ["For internal use onli", None])
    result = scan_licenses(docs, {"For Internal Use Only!": "closed"}).select(
        "licenses", "score"
    )
    assert_rows_equal(result, [(["closed"], 1 - 1 / 21), ([], 0.0)])
    with pytest.raises(ValueError, match="need words"):
        scan_licenses(docs, {"--": "none"})

"""Test rank-order language profiles against a reference implementation and on held-out data."""

import re
import zlib
from collections import Counter

import pytest

from ordermill.llm.language_id import (
    identify_languages,
    keep_identified,
    learn_profiles,
    run_language_id,
)
from tests.llm.corpora import (
    index_by_id,
    corpus_folder,
    corpus_rows,
    make_documents,
    random_text,
)
from tests.support import assert_rows_equal, make_df

LETTERS = {"north": "aeiklmn", "south": "aeioñrs", "east": "абвгдеж"}
EXAMPLES = [
    (lang, random_text(lang, 300, letters)) for lang, letters in LETTERS.items()
]


def make_labelled_texts(spark, rows):
    return make_df(spark, "lang string, text string", rows)


def reference_profile(text: str, size: int) -> list[str]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predictions_match_reference_out_of_place_distance(spark):
    size = 60
    profiles = {lang: reference_profile(text, size) for lang, text in EXAMPLES}

    def rank_distance(ngram: str, rank: int, profile: list[str]) -> int:
        return abs(profile.index(ngram) - rank) if ngram in profile else size

    def predict_language(text: str) -> tuple[str, float]:
        doc_profile = reference_profile(text, size)
        distance, lang = min(
            (
                sum(
                    rank_distance(ngram, i, profile)
                    for i, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, 1 - distance / (size * len(doc_profile))

    texts = [
        random_text(i, 1 + i, letters)
        for i in range(12)
        for letters in LETTERS.values()
    ]
    texts += ["AÑO, 12 años!", "a", "qqq"]
    model = learn_profiles(
        make_labelled_texts(spark, [*EXAMPLES, (None, "qqq"), ("mute", None)]), size
    )
    result = identify_languages(make_documents(spark, texts), model).drop("text")
    assert_rows_equal(
        result, [(i, *predict_language(text)) for i, text in enumerate(texts)]
    )


def test_identifies_language_of_held_out_documents(spark):
    result = index_by_id(run_language_id(spark, corpus_folder()))
    held_out = [
        row for row in corpus_rows() if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    ]
    assert {key for key, row in result.items() if row["held_out"]} == {
        r["doc_id"] for r in held_out
    }
    num_correct = sum(
        result[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert num_correct >= 0.99 * len(held_out)
    assert all(0 < row["score"] <= 1 for row in result.values())


def test_drops_texts_without_letters_or_in_unknown_script(spark):
    profiles = learn_profiles(make_labelled_texts(spark, EXAMPLES))
    docs = make_documents(
        spark,
        [None, "", "12 + ½ = ?", "日本語の文章", random_text(9, 20, LETTERS["east"])],
    )
    undetermined = identify_languages(docs, profiles).filter("lang_pred = 'und'")
    assert_rows_equal(
        undetermined.select("doc_id", "score"), [(i, 0.0) for i in range(3)]
    )
    assert_rows_equal(keep_identified(docs, profiles).select("doc_id"), [(4,)])


def test_without_labels_predicts_undetermined_and_keeps_texts_with_words(spark):
    profiles = learn_profiles(make_labelled_texts(spark, [(None, "abc")]))
    docs = make_documents(spark, ["abc", "1"])
    assert_rows_equal(
        identify_languages(docs, profiles).select("lang_pred"), [("und",)] * 2
    )
    assert_rows_equal(keep_identified(docs, profiles), [(0, "abc")])


def test_rejects_label_column_with_too_many_distinct_values(spark):
    with pytest.raises(ValueError, match="over 2 values"):
        learn_profiles(make_labelled_texts(spark, EXAMPLES), max_languages=2)

"""Language identification by rank-order profiles of n-grams (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of a text or a language in descending frequency. The n-grams are one
to three characters of a lowercased word, padded with a space on each side. A document is assigned
the language whose profile has the smallest out-of-place distance from its own.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    desc,
    isnotnull,
    sort_array,
    struct,
)

from ordermill.llm.frames import read_corpus, unused_column_name, with_struct_fields
from ordermill.llm.tasks import map_slices, apply_row_udf, utf8
from ordermill.operators.ordered import top_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 1000
MAX_LANGUAGES = 200

# Below this score, barely one in ten of a document's n-grams appears in any profile.
MIN_SCORE = 0.1

# Three code points fit in one integer, so n-grams are encoded exactly rather than hashed.
_CODE_POINT_BITS = 21


class LanguageProfiles:
    """Ranked n-gram profiles, with at most ``size`` n-grams per language."""

    def __init__(self, ranked_grams: Mapping[str, Sequence[int]], size: int) -> None:
        self.size = size
        self.languages = sorted(ranked_grams)
        self.grams = np.unique(
            [gram for grams in ranked_grams.values() for gram in grams]
        )
        # The last row is for unknown n-grams. The default rank is over ``size`` from any real rank.
        shape = len(self.grams) + 1, len(self.languages)
        self.ranks = np.full(shape, 2 * size, np.min_scalar_type(2 * size))
        for column, language in enumerate(self.languages):
            rows = np.searchsorted(self.grams, ranked_grams[language])
            self.ranks[rows, column] = np.arange(len(rows))

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the nearest language and its score: 1 - distance / maximum possible distance."""
        grams, counts = _count_ngrams(text)
        if not (len(grams) and self.languages):
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self.grams, profile)
        rows[self.grams.take(rows, mode="clip") != profile] = len(self.grams)
        out_of_place = np.abs(self.ranks[rows].T - np.arange(len(profile)))
        distances = np.minimum(out_of_place, self.size).sum(axis=1)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            self.size * len(profile)
        )


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Count the n-grams of all rows with a non-null ``lang``, and rank them for each language.

    Duplicate rows are all counted. Ties rank the shorter n-gram first, then by code point. Counts
    are pre-aggregated before the shuffle, and only the profiles are collected to the driver.
    Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = docs.filter(isnotnull("lang")).select(col("lang").cast("string"), utf8())
    counts = (
        map_slices(
            labelled,
            _count_ngrams_by_language,
            "lang string, gram bigint, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    top_grams = top_per_group(counts, ["lang"], [desc("count"), "gram"], size)
    ranked_grams = sort_array(collect_list(struct("place", "gram")))["gram"]
    profiles = (
        top_grams.groupBy("lang")
        .agg(ranked_grams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; check it or raise max_languages"
        )
    return LanguageProfiles(dict(profiles), size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the document's full text.

    Ties go to the language that sorts first. Text that is null or has no letters gets ``und`` with
    score 0, as does every text if there are no profiles. No shuffle is needed.

    See :mod:`ordermill.llm` for the handling of null ids, duplicate rows, long texts, empty tables
    and extra columns.
    """
    return with_struct_fields(docs, _predict_language(profiles))


def keep_identified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows with a positive score of at least ``min_score``, leaving columns unchanged.

    If there are no profiles to score against, every row whose text contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(profiles)
    flag_col = unused_column_name(docs, "stays")
    is_identified = (prediction["score"] > 0) & (prediction["score"] >= min_score)
    return (
        with_struct_fields(docs, struct(is_identified.alias(flag_col)))
        .filter(flag_col)
        .drop(flag_col)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Learn profiles from the training split and predict the language of every document."""
    docs = read_corpus(spark, folder)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    return apply_row_udf(profiles.identify, "lang_pred string, score double", utf8())


def _count_ngrams_by_language(
    languages: list[str], texts: list[bytes]
) -> Iterator[list]:
    texts_by_language = defaultdict(list)
    for language, text in zip(languages, texts):
        texts_by_language[language].append(text)
    for language, language_texts in texts_by_language.items():
        grams, counts = _count_ngrams(b" ".join(language_texts))
        yield [[language] * len(grams), grams, counts]


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, and their counts."""
    padded = f" {text.decode(errors='replace').lower()} ".encode("utf-32-le")
    is_letter = np.strings.isalpha(np.frombuffer(padded, "<U1"))
    unigrams = np.where(is_letter, np.frombuffer(padded, "<u4"), ord(" ")).astype(
        np.int64
    )
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    in_word_grams = (
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    )
    return np.unique(np.concatenate(in_word_grams), return_counts=True)

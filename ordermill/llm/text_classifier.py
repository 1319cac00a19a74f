"""Logistic regression classifier using only a text's character, word and structural features."""

from dataclasses import dataclass
from math import log, log1p

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from ordermill.llm.frames import join_results, document_key
from ordermill.llm.tasks import apply_row_udf, utf8
from ordermill.llm.word_hashes import word_hashes
from ordermill.operators.joins import materialize_and_broadcast_if_small
from ordermill.operators.ordered import sort_and_limit
from ordermill.storage import materialize

TRAINING_ROWS = 50_000
WORD_BUCKETS = 128

_BYTE_CLASSES = 129
_SHAPE_FEATURES = 7
_FEATURES = _BYTE_CLASSES + WORD_BUCKETS + _SHAPE_FEATURES
_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class TextClassifier:
    """The ``weights`` and ``intercept`` of the model, and the log odds of its training labels."""

    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    def evidence(self) -> Column:
        """Return the log-likelihood ratio of ``text``: its log odds of label 1 minus the prior."""
        score = apply_row_udf(
            lambda text: _extract_features(text) @ self.weights, "double", utf8()
        )
        return score + (self.intercept - self.prior_log_odds)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> TextClassifier:
    """Fit the model to ``labels``, which has ``doc_id`` and a 0/1 column named by ``label_col``.

    At most ``training_rows`` labelled ids are sampled by hash. Null ids and null labels are
    ignored, and conflicting labels resolve to the minimum. Unless both classes are present, the
    model gives every text a log-likelihood ratio of zero.
    """
    doc_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    )
    sampled_labels = sort_and_limit(
        doc_labels.withColumn("lot", xxhash64("doc_id")), ["lot"], training_rows
    )
    labelled_docs = join_results(
        docs,
        col("doc_id"),
        materialize_and_broadcast_if_small(sampled_labels.drop("lot"), "labels"),
        "inner",
    )
    features = apply_row_udf(_extract_features, "array<float>", utf8()).alias(
        "features"
    )
    examples = labelled_docs.select(document_key().alias("document"), "label", features)
    examples = materialize(
        examples.dropDuplicates(["document"]).drop("document"), "examples"
    )

    num_rows, num_positive = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    prior = log((num_positive + 1) / (num_rows - num_positive + 1))
    if num_positive in (0, num_rows):
        return TextClassifier(np.zeros(_FEATURES), prior, prior)
    training_df = examples.withColumn("features", array_to_vector("features"))
    # The features already share one scale. The L2 penalty is a fixed Gaussian prior on the weights.
    estimator = LogisticRegression(
        regParam=0.02 / num_rows, standardization=False, maxIter=60
    )
    model = estimator.fit(training_df.coalesce(num_rows // _ROWS_PER_TASK + 1))
    return TextClassifier(model.coefficients.toArray(), model.intercept, prior)


def _extract_features(text: bytes) -> np.ndarray:
    """Return sqrt-scaled ASCII character and word bucket frequencies, plus structural features."""
    words = word_hashes(text)
    if not (num_words := len(words)):
        return np.zeros(_FEATURES, np.float32)
    byte_classes = np.minimum(np.frombuffer(text, np.uint8), _BYTE_CLASSES - 1)
    char_freqs = np.bincount(byte_classes, minlength=_BYTE_CLASSES) / len(text)
    bucket_freqs = np.bincount(words % WORD_BUCKETS, minlength=WORD_BUCKETS) / num_words
    _, unigram_counts = np.unique(words, return_counts=True)
    _, bigram_counts = np.unique(words[:-1] * 31 + words[1:], return_counts=True)
    lines = [line for line in text.splitlines() if line.strip()]
    shape_features = [
        log(num_words) / 10,
        log(len(text) / num_words) / 4,
        log(num_words / len(lines)) / 10,
        log1p(len(unigram_counts)) / log1p(num_words),
        (unigram_counts.max() - 1) / num_words,
        (num_words - 1 - len(bigram_counts)) / num_words,
        1 - len(set(lines)) / len(lines),
    ]
    return np.concatenate(
        [np.sqrt(char_freqs), np.sqrt(bucket_freqs), shape_features], dtype=np.float32
    )

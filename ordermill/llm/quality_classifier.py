"""Score document quality with hierarchical empirical Bayes, combining text scores and site priors.

Each host's rate of high-quality documents has a beta prior centered on the corpus rate, and each
path's rate has one centered on its host's rate. Classifier probabilities serve as soft counts, from
which both prior strengths are estimated by the method of moments. Sites with few documents shrink
toward their parent's rate, while estimates for large sites are dominated by their own data.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.llm.frames import join_results, document_key, read_corpus
from ordermill.llm.text_classifier import TextClassifier, train_classifier
from ordermill.operators.joins import (
    materialize_and_broadcast_if_small,
    prepare_for_skew_join,
)
from ordermill.storage import materialize

# Bounds on prior strength, expressed as an equivalent number of documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1e6


class Site(NamedTuple):
    """A document's source: its ``host`` and its ``path`` on that host."""

    host: Column | str
    path: Column | str


def parse_site(url: Column | str) -> Site:
    """Extract the lowercase host without ``www.`` and the top directory; both null for invalid URLs."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    top_directory = regexp_extract(path, "^/(.*?)/", 1)
    return Site(regexp_replace(lower(host), r"^www\.", ""), top_directory)


def classify_quality(
    docs: DataFrame, classifier: TextClassifier, site: Site, threshold: float = 0.5
) -> DataFrame:
    """Add each document's probability of being high quality, along with its components.

    - ``text_score``: the probability based on the text alone.
    - ``host_prior`` and ``path_prior``: the leave-one-out posterior mean rates of its host and path.
      The document itself is excluded to avoid double-counting its evidence.
    - ``score``: the path prior updated with the text evidence.
    - ``kept``: whether ``score`` is at least ``threshold``.

    Text with no words scores 0 and does not affect the site priors. A null host or path is treated
    as a separate site. Rows are pre-aggregated before any shuffle by site, so host skew adds no cost.

    See :mod:`ordermill.llm` for the handling of null IDs, duplicate rows, long texts, empty tables
    and extra columns.
    """
    join_key = document_key(host=xxhash64(site.host), path=xxhash64(site.path))
    evidence = when(col("text").rlike(r"\S"), classifier.evidence())
    scored = docs.select(join_key.alias("document"), evidence.alias("evidence"))
    scored = materialize(scored.dropDuplicates(["document"]), "evidence").select(
        "*",
        "document.host",
        "document.path",
        _sigmoid(col("evidence") + classifier.prior_log_odds).alias("text_score"),
    )
    prior = col("path_prior")
    score = zeroifnull(_sigmoid(log(prior) - log1p(-prior) + col("evidence")))
    predictions = with_site_priors(scored).select(
        "document",
        zeroifnull("text_score").alias("text_score"),
        "host_prior",
        "path_prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )
    return join_results(docs, join_key, predictions)


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows with ``host``, ``path`` and ``text_score``."""
    aggregations = count("text_score").alias("n"), zeroifnull(
        F.sum("text_score")
    ).alias("good")
    path_stats = materialize(scored.groupBy("host", "path").agg(*aggregations), "paths")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    n, score_sum = path_stats.agg(
        zeroifnull(F.sum("n")), zeroifnull(F.sum("good"))
    ).first()
    corpus_rate = lit((score_sum + 1) / (n + 2))
    host_strength = prior_strength(host_stats, lit(""))
    path_strength = prior_strength(path_stats, "host")

    def posterior_mean(level: str, parent_rate: Column, strength: float) -> Column:
        n_others = col(f"{level}_n") - isnotnull("text_score").cast("int")
        others_score_sum = col(f"{level}_good") - zeroifnull("text_score")
        mean = (others_score_sum + strength * parent_rate) / (n_others + strength)
        return least(greatest(mean, lit(1e-12)), lit(1 - 1e-12))

    site_stats = path_stats.toDF("host", "path", "path_n", "path_good").join(
        prepare_for_skew_join(host_stats, "host").toDF("host", "host_n", "host_good"),
        "host",
    )
    return (
        scored.join(
            materialize_and_broadcast_if_small(site_stats, "sites"), ["host", "path"]
        )
        .withColumn("host_prior", posterior_mean("host", corpus_rate, host_strength))
        .withColumn(
            "path_prior", posterior_mean("path", col("host_prior"), path_strength)
        )
        .select(*scored.columns, "host_prior", "path_prior")
    )


def prior_strength(group_stats: DataFrame, parent_key: Column | str) -> float:
    """Estimate the parent prior's strength, in documents, from each group's ``n`` and ``good``.

    The strength is the ratio of within-group variance to the variance between true group rates,
    both estimated by ANOVA. Groups that differ no more than expected by chance get the maximum.
    """
    n = col("n").cast("double")
    score_sum = col("good")
    anova_terms = (
        group_stats.filter(n > 0)
        .groupBy(parent_key)
        .agg(
            F.sum(score_sum - score_sum**2 / n).alias("within"),
            F.sum(n - 1).alias("within_degrees"),
            (F.sum(score_sum**2 / n) - F.sum(score_sum) ** 2 / F.sum(n)).alias(
                "between"
            ),
            (count("*") - 1).alias("between_degrees"),
            (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("weight"),
        )
    )
    within_variance = try_divide(F.sum("within"), F.sum("within_degrees"))
    between_variance = try_divide(
        F.sum("between") - F.sum("between_degrees") * within_variance, F.sum("weight")
    )
    groups_differ = (between_variance > 0) & (F.sum("between_degrees") > 0)
    (strength,) = anova_terms.agg(
        when(groups_differ, try_divide(within_variance, between_variance))
    ).first()
    if strength is None:
        return MAX_PRIOR_STRENGTH
    return min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs = read_corpus(spark, folder)
    classifier = train_classifier(docs, read_corpus(spark, folder, "labels"))
    scored = classify_quality(docs, classifier, Site("source", "lang"))
    return scored.select(
        "doc_id", "kept", "score", "text_score", "host_prior", "path_prior"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))

"""Document quality scoring using a text classifier and a hierarchical empirical Bayes prior per site.

The rate of high-quality documents is modelled as Beta-distributed: each path's rate is centred on its host's,
and each host's on the corpus's. The prior strength at both levels is estimated from the corpus itself. A
document's log-odds are those of its path's posterior plus the log-likelihood ratio of its own text.
"""

from __future__ import annotations

import math
import string
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from txwatch.llm.joins import join_summary
from txwatch.llm.texts import sanitize_text
from txwatch.workspace import materialize, materialize_with_metrics

# Features share one scale and one penalty, so a feature that barely varies in the labelled data gets no weight.
REG_PARAM = 1e-4
MAX_ITERATIONS = 1000
EXAMPLES_PER_TASK = 25_000

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 10_000.0

# Uppercase and lowercase letters, followed by the character classes whose per-word rates are features.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    "!?",
    "|",
    "#$%&*+<=>@\\^_`{}~",
)
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)],
    float,
)

# Additive smoothing: rates include this many extra plain words, so that one word cannot dominate a short text.
EXTRA_WORDS = 3


def parse_site(url: str | Column) -> tuple[Column, Column]:
    """Return a URL's host without `www.` and its top-level directory for `score_quality`, or nulls if invalid."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def extract_text_features(data: bytes) -> list[float]:
    """Return length, repetition and character-class features of the full text, each roughly between 0 and 1."""
    words = data.split()
    lines = [line for line in data.splitlines() if line]
    n_upper, n_lower, *symbol_counts = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_CLASS_MATRIX
    ).tolist()
    n_words = len(words) + EXTRA_WORDS
    return [
        math.log1p(len(words)) / 20,
        math.log1p(len(data) / n_words) / 5,
        1 - math.log(len(set(words)) + EXTRA_WORDS, n_words),
        sum(map(eq, words, words[1:])) / n_words,
        1 - (len(set(lines)) + 1) / (len(lines) + 1),
        n_upper / (n_upper + n_lower + EXTRA_WORDS),
        *(min(2 * n / n_words, 1.0) for n in symbol_counts),
    ]


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, its `quality` probability and a `keep` flag set if that reaches `threshold`.

    `labels` assigns a `quality` of 0 or 1 to some ids, and a logistic regression is trained on all of them.
    The output also has the classifier's `text_score`, and leave-one-out `host_quality` and `path_quality`
    estimates from the site's other documents. A labelled document contributes its label to these estimates; an
    unlabelled one contributes its score, weighted by the strength of its text evidence.

    A text that is null or has no words gets quality 0 and zero weight; long texts are not truncated. Null hosts
    are grouped as one site, as are a host's null paths. Null labels are ignored and duplicate labels averaged;
    text evidence is used only if both classes are present. Duplicate rows are each scored and counted. Other
    columns are ignored, and empty input returns no rows.
    """
    return _score(documents, labels, host, path, threshold).drop("digest")


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all their columns.

    Each row is scored on its own text and site, even if its id is null or duplicated.
    """
    rejected = _score(documents, labels, host, path, threshold).filter("NOT keep")
    rejected = materialize(
        rejected.select(struct("doc_id", "digest").alias("key")), "rejected"
    )
    keyed_rows = documents.select(
        struct("doc_id", _row_digest(host, path)).alias("key"), struct("*").alias("row")
    )
    return keyed_rows.join(rejected, "key", "left_anti").select("row.*")


def _site_columns(host: Column, path: Column) -> list[Column]:
    return [
        coalesce(column.cast("string"), lit("")).alias(name)
        for name, column in {"host": host, "path": path}.items()
    ]


def _row_digest(host: Column, path: Column) -> Column:
    """Hash the text and site to distinguish rows that share an id but may be scored differently."""
    return xxhash64("text", *_site_columns(host, path)).alias("digest")


def _score(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    classified, base_log_odds = _classify(documents, labels, host, path)
    path_stats = classified.groupBy("host", "path").agg(
        F.sum("n").alias("path_n"), F.sum("good").alias("path_good")
    )
    path_stats, corpus_stats = materialize_with_metrics(
        path_stats, "paths", n=F.sum("path_n"), good=F.sum("path_good")
    )
    n_total = corpus_stats["n"] or 0.0
    n_good = corpus_stats["good"] or 0.0
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
    )
    site_stats = join_summary(path_stats, host_stats, ["host"], "path")
    host_strength = _estimate_prior_strength(
        host_stats.withColumns({"all_n": lit(n_total), "all_good": lit(n_good)}),
        "host",
        "all",
    )
    path_strength = _estimate_prior_strength(site_stats, "path", "host")

    def compute_posterior(level: str, prior: Column, strength: float) -> Column:
        n_other_good = col(f"{level}_good") - col("good")
        n_other = col(f"{level}_n") - col("n")
        return (strength * prior + n_other_good) / (strength + n_other)

    def apply_evidence(prior: Column) -> Column:
        odds = prior * exp("evidence")
        return coalesce(odds / (odds + 1 - prior), lit(0.0))

    host_posterior = compute_posterior(
        "host", lit((n_good + 1) / (n_total + 2)), host_strength
    )
    path_posterior = compute_posterior("path", host_posterior, path_strength)
    return join_summary(
        classified, site_stats, ["host", "path"], "doc_id", "digest"
    ).select(
        "doc_id",
        "digest",
        apply_evidence(lit(1 / (1 + math.exp(-base_log_odds)))).alias("text_score"),
        host_posterior.alias("host_quality"),
        path_posterior.alias("path_quality"),
        apply_evidence(path_posterior).alias("quality"),
        (apply_evidence(path_posterior) >= threshold).alias("keep"),
    )


def _classify(
    documents: DataFrame, labels: DataFrame, host: Column, path: Column
) -> tuple[DataFrame, float]:
    """Return the classified documents and the base log-odds of the labels.

    Each document gets a log-likelihood ratio (`evidence`), a weight (`n`) and a weighted label or score (`good`).
    """

    @arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text_features(data.as_py()) for data in texts),
            pa.list_(pa.float32()),
        )

    features = featurize(sanitize_text("text").cast("binary")).alias("features")
    featurized = documents.select(
        "doc_id", _row_digest(host, path), *_site_columns(host, path), features
    )
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    has_words = col("features")[0] > 0
    label = col("label")
    featurized = featurized.join(mean_labels, "doc_id", "left").withColumn(
        "label", when(has_words, label)
    )
    metrics = {
        "good": count_if(F.round(label) == 1),
        "bad": count_if(F.round(label) == 0),
    }
    featurized, class_counts = materialize_with_metrics(
        featurized, "text-features", **metrics
    )

    base_log_odds = math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1))
    log_odds = lit(base_log_odds)
    if all(class_counts.values()):
        n_partitions = sum(class_counts.values()) // EXAMPLES_PER_TASK + 1
        log_odds = _fit_log_odds(
            featurized.filter(label.isNotNull()).repartition(n_partitions)
        )
    evidence = when(has_words, log_odds - base_log_odds)
    weight = when(label.isNotNull(), 1.0).otherwise(
        coalesce(tanh(F.abs(evidence) / 2), lit(0.0))
    )
    weighted_score = weight * coalesce(label, 1 / (1 + exp(-log_odds)))
    return (
        featurized.withColumns(
            {"evidence": evidence, "n": weight, "good": weighted_score}
        ),
        base_log_odds,
    )


def _fit_log_odds(labelled: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression.

    Coefficients are rounded because their last digits depend on task order.
    """
    examples = labelled.select(array_to_vector("features"), F.round("label")).toDF(
        "features", "label"
    )
    model = LogisticRegression(
        regParam=REG_PARAM, standardization=False, maxIter=MAX_ITERATIONS
    ).fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError("The quality classifier did not converge.")
    terms = (
        col("features")[i] * round(weight, 3)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 3)))


def _estimate_prior_strength(
    group_stats: DataFrame, level: str, parent_level: str
) -> float:
    """Estimate the prior strength (the pseudo-count given to the parent's rate) by the method of moments.

    The more a level's groups vary beyond sampling variance, the weaker their prior.
    """
    n = col(f"{level}_n")
    parent_n = col(f"{parent_level}_n")
    rate = col(f"{level}_good") / n
    parent_rate = try_divide(f"{parent_level}_good", parent_n)
    sampling_variance = parent_rate * (1 - parent_rate) * (1 - n / parent_n)
    moments = F.sum(n * (rate - parent_rate) ** 2 - sampling_variance), F.sum(
        greatest(n - 1, lit(0)) * sampling_variance
    )
    excess_variance, max_excess_variance = (
        group_stats.filter(n > 0).agg(*moments).first()
    )
    if not max_excess_variance or excess_variance <= 0:
        return STRONGEST_PRIOR
    return min(
        max(max_excess_variance / excess_variance - 1, WEAKEST_PRIOR), STRONGEST_PRIOR
    )

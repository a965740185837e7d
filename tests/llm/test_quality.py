"""The low-quality texts in this module are deliberately corrupted test data."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from txwatch.llm.quality import drop_low_quality, score_quality, parse_site
from txwatch.llm.queries import document_site
from txwatch.llm.tables import read_table


def test_identical_texts_are_scored_by_site_and_sparse_sites_shrink_to_corpus_mean(
    spark,
):
    positive_rates = {
        "fine.org/a": 0.95,
        "fine.org/b": 0.95,
        "fine.org/ads": 0.1,
        "spam.org/a": 0.05,
        "spam.org/b": 0.05,
    }
    labelled = [
        (site, int(i < 100 * rate))
        for site, rate in positive_rates.items()
        for i in range(100)
    ]
    labelled += [("tiny.org/a", 0)]
    eval_sites = [
        *positive_rates,
        "fine.org/new",
        "spam.org/new",
        "tiny.org/a",
        "new.org/a",
    ]
    sites = [site for site, _ in labelled] + eval_sites
    rows = [
        (doc_id, "The same text.", f"https://www.{site}/page?x=1")
        for doc_id, site in enumerate(sites)
    ]
    labels_df = table(spark, enumerate(label for _, label in labelled), "labels")
    scored_df = score_quality(
        table(spark, rows, "doc_id BIGINT, text STRING, url STRING"),
        labels_df,
        *parse_site("url"),
    )
    scores = {
        sites[row.doc_id]: row
        for row in scored_df.collect()
        if row.doc_id >= len(labelled)
    }

    corpus_mean = sum(positive_rates.values()) / len(positive_rates)
    assert all(
        row.text_score == pytest.approx(corpus_mean, abs=0.01)
        for row in scores.values()
    )
    assert all(
        scores[site].quality == pytest.approx(rate, abs=0.03)
        for site, rate in positive_rates.items()
    )
    assert scores["new.org/a"].quality == pytest.approx(corpus_mean, abs=0.01)
    assert (
        scores["spam.org/new"].quality
        < scores["tiny.org/a"].quality
        < corpus_mean
        < scores["fine.org/new"].quality
    )
    assert {site for site, row in scores.items() if row.keep} == {
        "fine.org/a",
        "fine.org/b",
        "fine.org/new",
    }


def test_held_out_accuracy_on_stored_documents(spark, medium_dir):
    corpus_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        corpus_df, labels_df.filter("doc_id % 3 > 0"), *document_site()
    )
    predictions = {row.doc_id: row.keep for row in scored_df.collect()}
    is_correct = [
        predictions[row.doc_id] == row.quality
        for row in labels_df.filter("doc_id % 3 = 0").collect()
    ]
    assert len(predictions) == corpus_df.count() and sum(is_correct) >= 0.97 * len(
        is_correct
    )


def test_drops_low_quality_and_handles_edge_cases_and_duplicate_rows(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(200)]
    rows = [
        (doc_id, text if doc_id % 4 else text.replace(" ", "$$$ "))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[1],
        rows[4],
        (300, None),
        (301, " \n"),
        (302, generate_text(rng, 100_000)),
        (None, texts[1]),
    ]
    rows += [(None, rows[8][1]), (None, None), (151, rows[12][1])]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)] + [
        (1, 1),
        (101, None),
        (None, 0),
        (300, 1),
    ]
    corpus_df = with_conflicting_columns(
        table(spark, rows, "documents"), "quality", "keep", "host", "label", "features"
    )
    filtered_df = drop_low_quality(
        corpus_df, table(spark, labels, "labels"), *document_site()
    )
    assert filtered_df.columns == corpus_df.columns
    expected = [doc_id for doc_id in range(200) if doc_id % 4] + [1, 302, None]
    assert sorted(repr(row.doc_id) for row in filtered_df.collect()) == sorted(
        map(repr, expected)
    )


def test_keeps_all_non_blank_texts_when_there_are_no_labels(spark):
    scored_df = score_quality(
        documents(spark, EDGE_CASE_TEXTS),
        table(spark, [], "labels"),
        col("source"),
        col("lang"),
    )
    assert [row[-2:] for row in sorted(scored_df.collect())] == [(0, False)] * 3 + [
        (0.5, True)
    ] * (len(EDGE_CASE_TEXTS) - 3)


def test_handles_empty_corpus(spark):
    assert (
        drop_low_quality(
            documents(spark, []), table(spark, [(1, 1)], "labels"), *document_site()
        ).count()
        == 0
    )

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns
from tests.support import read_rows
from txwatch.llm.language import fit_language_model, identify_language, count_ngrams
from txwatch.llm.queries import languages

LABELLED_DOCUMENTS = [
    (1, "The cat and the hat", "en"),
    (2, "then that", "en"),
    (3, "Die Katze und der Bär", "de"),
]


def reference_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )


def test_posteriors_match_reference_naive_bayes(spark):
    counts = {"de": Counter(), "en": Counter()}
    for _, text, lang in LABELLED_DOCUMENTS:
        counts[lang] += reference_ngrams(text)
    vocabulary = counts["de"] + counts["en"]

    def likelihood(lang, text):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        return math.prod(
            (counts[lang][ngram] + 0.1) / total
            for ngram in reference_ngrams(text).elements()
            if ngram in vocabulary
        )

    model = fit_language_model(
        table(
            spark,
            [*LABELLED_DOCUMENTS, (4, None, "fr"), (5, "no label", None)],
            "documents",
        )
    )
    assert model.languages == ("de", "en")
    for row in identify_language(
        documents(spark, ["nd", "AT, 9 ze", "Är", "q"]), model
    ).collect():
        joint = {"de": likelihood("de", row.text), "en": 2 * likelihood("en", row.text)}
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            joint[row.lang_pred] / sum(joint.values()), rel=1e-4
        )


def test_ngram_counts_cover_long_texts_without_crossing_rows():
    texts = [text or "" for text in EDGE_CASE_TEXTS if "😀" not in (text or "")] * 2
    totals = Counter()
    for row_indices, _, counts in count_ngrams(pa.array(texts)):
        for row_index, count in zip(row_indices.tolist(), counts.tolist()):
            totals[row_index] += count
    assert totals == {
        row_index: reference_ngrams(text).total()
        for row_index, text in enumerate(texts)
    }


def test_handles_edge_cases_and_duplicate_rows(spark):
    corpus_df = with_conflicting_columns(
        table(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "der")], "documents"
        ),
        "score",
    )
    result_df = identify_language(
        corpus_df, fit_language_model(table(spark, LABELLED_DOCUMENTS * 2, "documents"))
    )
    assert result_df.columns == [*corpus_df.columns, "lang_pred"]
    assert len(rows := result_df.collect()) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_language_ties_are_broken_alphabetically(spark):
    corpus_df = table(spark, [(1, "same", "nn"), (2, "same", "nb")], "documents")
    assert {
        row[-2:]
        for row in identify_language(corpus_df, fit_language_model(corpus_df)).collect()
    } == {("nb", 0.5)}


def test_handles_empty_training_or_scoring_input(spark):
    empty_df = documents(spark, [])
    labelled_df = table(spark, LABELLED_DOCUMENTS, "documents")
    assert identify_language(labelled_df, fit_language_model(empty_df)).first()[
        -2:
    ] == ("und", 0)
    assert identify_language(empty_df, fit_language_model(labelled_df)).collect() == []


def test_held_out_accuracy_on_stored_documents(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    predictions = languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)

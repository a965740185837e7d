"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns
from tests.support import read_rows
from txwatch.llm.boosting import BoostedTrees, logistic
from txwatch.llm.pii import PiiDetector, detect_pii
from txwatch.llm.pii_candidates import find_candidates
from txwatch.llm.pii_examples import generate_synthetic_examples
from txwatch.llm.queries import personal_data
from txwatch.llm.tables import read_table

FRAGMENTS = [
    *"a1..@@ -+_(\n",
    "b.c",
    "255",
    "256",
    "0007",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+49 30 123456",
    "é",
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
)


def reference_spans(text):
    return [
        [(kind, *m.span()) for m in re.finditer(pattern, text) if is_valid(m[0])]
        for kind, pattern, is_valid in REFERENCE_RULES
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(documents(spark, [])))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=20).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    assert sorted(span[:3] for span in find_candidates(text)[0]) == sorted(
        sum(reference_spans(text), [])
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "write ann.lee [at] example [dot] org today",
            [("email", "ann.lee [at] example [dot] org")],
        ),
        ("reach us on (415) 555-0132 after noon", [("phone", "(415) 555-0132")]),
        ("Phone: 4155550132.", [("phone", "4155550132")]),
        ("Invoice: 4155550132.", []),
        ("they were born 14.03.1987 in town", [("birth_date", "14.03.1987")]),
        ("the bridge opened 14.03.1987 in town", []),
        ("their SSN is 219-09-9999, they said", [("national_id", "219-09-9999")]),
        (
            "pay to GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "seen from 2001:db8::8a2e:370:7334 at 12:30:45",
            [("ip", "2001:db8::8a2e:370:7334")],
        ),
        (
            "both 4111111111111111 4111111111111112 were tried",
            [("card", "4111111111111111")],
        ),
        (
            "from 1999-2004 it rose by 125 000 000 under version 2.0, look at the dot product",
            [],
        ),
    ],
)
def test_detects_pii_by_format_and_context(detector, text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in detector.spans([text])[0]
    ] == expected


def test_precision_and_recall_on_unseen_examples(spark, small_dir, detector):
    examples = generate_synthetic_examples(
        read_table(spark, small_dir, "documents"), n_examples=2000, seed=1
    )
    predicted = detector.spans([example.text for example in examples])
    is_correct = [
        span[:3] in ex.spans
        for ex, spans in zip(examples, predicted)
        for span in spans
        if span.probability < 1
    ]
    is_detected = [
        label in {span[:3] for span in spans}
        for ex, spans in zip(examples, predicted)
        for label in ex.spans
    ]
    assert np.mean(is_correct) >= 0.97 and np.mean(is_detected) >= 0.95


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (12_000, 3))
    true_probs = np.where((features[:, 0] > 0.2) ^ (features[:, 1] > -0.3), 0.8, 0.1)
    labels = (rng.random(12_000) < true_probs).astype(float)
    underfit = BoostedTrees.fit(features[:8000], labels[:8000], n_trees=2, depth=3)
    calibrated = underfit.calibrated(features[8000:], labels[8000:])
    mae_before, mae_after = (
        np.abs(logistic(model.log_odds(features)) - true_probs).mean()
        for model in (underfit, calibrated)
    )
    assert mae_after < 0.04 < 0.1 < mae_before


def test_handles_edge_cases_and_duplicate_rows(spark, detector):
    long_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "+1" + " " * 300_000,
        "1." * 300 + "0" * 5000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        *[(None, "😀 1.2.3.4@example.org!")] * 2,
    ]
    corpus_df = with_conflicting_columns(
        table(spark, rows, "documents"), "spans", "redacted"
    )
    result_df = detect_pii(corpus_df, detector)
    assert result_df.columns == corpus_df.columns
    assert len(result_rows := result_df.collect()) == len(rows)
    for row in result_rows:
        if row.doc_id is None:
            assert ([span[:3] for span in row.spans], row.redacted) == (
                [("email", 2, 21), ("ip", 2, 9)],
                "😀 [EMAIL]!",
            )
        elif row.text == long_texts[-1]:
            assert [
                span[:3] for span in row.spans if span.probability == 1
            ] == reference_spans(row.text)[1]
        else:
            assert (row.spans, row.redacted) == ([], row.text)
    assert detect_pii(documents(spark, []), detector).collect() == []
    assert len(generate_synthetic_examples(corpus_df, n_examples=50)) == 50


def test_stored_documents_match_reference_scan_without_false_positives(
    spark, medium_dir
):
    report = {row.doc_id: row for row in personal_data(spark, medium_dir).collect()}
    for row in read_rows(medium_dir, "documents"):
        spans_by_kind, actual = reference_spans(row["text"]), report.pop(row["doc_id"])
        expected_spans = [
            "%s:%d:%d" % span
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        ]
        assert actual[1:6] == (
            *map(len, spans_by_kind),
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(actual.spans.split(","))
        for kind, start, end in (
            span.split(":")
            for span in set(actual.spans.split(",")) - {"", *expected_spans}
        ):
            assert kind == "card" and is_card(row["text"][int(start) : int(end)])
    assert not report

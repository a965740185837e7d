"""All credentials in this module are synthetic test data."""

import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns
from tests.support import get_executed_plan, read_rows
from txwatch.llm.queries import secrets
from txwatch.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from txwatch.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query

HEX = "0123456789abcdef" * 2
REDACTION_CASES = {
    f'é😀 ToKeN = "{HEX}" x': 'é😀 ToKeN = "[ASSIGN]" x',
    "APIKEY:abcdef api_key='abcde' passwd= hunter22": "APIKEY:[ASSIGN] api_key='abcde' passwd= [ASSIGN]",
    "token=token: abcdefg to\u212aen=abcdefg": "token=token: abcdefg to\u212aen=abcdefg",
    f"AKIA{'A' * 16} AKIA{'A' * 15} akia{'z' * 16}": f"[ACCESS] AKIA{'A' * 15} akia{'z' * 16}",
    f"{HEX[:24]} {HEX[:23]}": f"[HEX] {HEX[:23]}",
    f"-----BEGIN RSA PRIVATE KEY-----\n{'Q' * 64}\nQQ==\n-----END RSA PRIVATE KEY----- ok": "[PRIVATE_KEY] ok",
    f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}": "[WEB_TOKEN]",
    f"Authorization: Bearer {'z' * 20}": "Authorization: Bearer [BEARER]",
    "db://ann:pa55word@host/ http://host:80/a@b": "db://ann:[URL_PASSWORD]@host/ http://host:80/a@b",
    f"ghp_{'Z' * 36} xoxb-{'1' * 12} sk_live_{'Z' * 20} AIza{'Z' * 35}": "[GITHUB] [SLACK] [STRIPE] [GOOGLE]",
    "x " * 500_000 + "secret=at-the-end": "x " * 500_000 + "secret=[ASSIGN]",
}

REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "ab", "abc", "Bca", "é", "[ab]", "[^a]", ".", r"\b", "(?!c)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "{0,2}", "{1,3}", "{2}", "{4}"])).map(
            lambda pair: "(?i:%s)%s" % pair
        ),
    ),
    max_leaves=6,
)


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), query.trigrams()).search(query).tolist()


@settings(deadline=None, max_examples=400)
@given(
    REGEX_STRATEGY,
    st.lists(
        st.lists(st.sampled_from(["a", "b", "AB", "abc", "Bca", "é"])).map("".join),
        min_size=8,
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_only_texts_with_required_trigrams_are_candidates():
    texts = [
        "api",
        "key api",
        "APIKEY",
        "my api_key",
        "to",
        "ken",
        "tok oke ken",
        "passw",
    ]
    assert candidates(BASE_RULES[0].pattern, texts) == [2, 3, 6]
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_redacts_secrets_and_preserves_near_misses(spark):
    assert {
        row.text: row.redacted
        for row in find_secrets(documents(spark, REDACTION_CASES)).collect()
    } == REDACTION_CASES


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"😀token:{HEX}"),
        (None, f"😀token:{HEX}"),
    ]
    corpus_df = with_conflicting_columns(
        table(spark, rows, "documents"), "spans", "redacted"
    )
    result_df = find_secrets(corpus_df)
    assert result_df.columns == corpus_df.columns
    assert len(result_rows := result_df.collect()) == len(rows)
    expected = {None: [("assign", 1, 39), ("hex", 7, 39)], 8: [("hex", 0, 70_000)]}
    for row in result_rows:
        assert [span[:3] for span in row.spans] == expected.get(row.doc_id, [])
        assert (row.redacted == row.text) == (not row.spans)
    assert find_secrets(documents(spark, [])).collect() == []


def test_stored_documents_match_reference_scan_without_a_shuffle(spark, medium_dir):
    reference_rules = (
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    expected = []
    for row in read_rows(medium_dir, "documents"):
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, row["text"])
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in reference_rules
        ]
        spans_csv = ",".join(
            "%s:%d:%d" % span
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        )
        expected.append(
            (
                row["doc_id"],
                *map(len, spans_by_kind),
                hashlib.sha256(spans_csv.encode()).hexdigest(),
                spans_csv,
            )
        )
    report_df = secrets(spark, medium_dir)
    assert sorted(map(tuple, report_df.collect())) == sorted(expected)
    assert any(row[-1] for row in expected) and "Exchange" not in get_executed_plan(
        report_df
    )

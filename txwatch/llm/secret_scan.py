"""Secret scanning with regular expressions, prefiltered by a trigram index.

Each task indexes its texts one segment at a time, so posting lists stay local to their texts and no
shuffle is needed. A rule runs only on texts that match its trigram query. A rule with no required
trigrams runs on every text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from txwatch.llm.spans import Span, with_findings
from txwatch.llm.texts import iter_slices
from txwatch.llm.trigrams import TrigramIndex, build_trigram_query

SEGMENT_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of `pattern` in ASCII mode.

    Capture group `group` holds the secret, which must be at least `least_length` characters long.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.least_length:
                yield Span(self.kind, *match.span(), match.start(self.group))


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{20,})*+"
        r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *(?:bearer|basic) +([\w+/.~=-]{16,})", 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@\[]+)(?=@)", 1, 3),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Scan each full `text` for secrets and add the matching `spans` and the `redacted` text.

    The result is equivalent to running every rule on every text. Spans from different rules may overlap, and
    spans with the same start follow rule order. Null or empty text has no spans and is left unchanged. Rows
    are scanned independently, including duplicates. Existing `spans` and `redacted` columns are overwritten
    and all other columns are preserved. Empty input returns no rows.
    """
    queries = [(rule, build_trigram_query(rule.pattern)) for rule in rules]
    query_trigrams = {trigram for _, query in queries for trigram in query.trigrams()}

    def find_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        for segment in iter_slices(texts, SEGMENT_BYTES):
            index = TrigramIndex(texts[segment], query_trigrams)
            rules_by_row = defaultdict(list)
            for rule, query in queries:
                for row in index.search(query).tolist():
                    rules_by_row[segment.start + row].append(rule)
            for row, candidate_rules in rules_by_row.items():
                text = texts[row].as_py()
                yield row, text, [
                    span for rule in candidate_rules for span in rule.spans(text)
                ]

    return with_findings(documents, find_spans, [rule.kind for rule in rules])

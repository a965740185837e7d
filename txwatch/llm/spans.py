"""Detected text spans, as half-open ranges of code points, and their redaction."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from txwatch.llm.texts import sanitize_text


class Span(NamedTuple):
    """A finding of a given `kind`. The prefix before `hide_from` only labels the secret and needs no redaction."""

    kind: str
    start: int
    end: int
    hide_from: int
    probability: float = 1.0


SPAN_TYPE = pa.struct(
    zip(Span._fields, (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64()))
)
FINDINGS_TYPE = pa.struct({"spans": pa.list_(SPAN_TYPE), "redacted": pa.string()})

# Takes a batch of texts and yields (row index, text, spans) for each text that may contain a finding.
SpanFinder = Callable[[pa.Array], Iterable[tuple[int, str, list[Span]]]]


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with `[KIND]`, merging overlapping spans under the first span's tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.hide_from):
        if span.hide_from >= cursor:
            parts += text[cursor : span.hide_from], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_findings(
    documents: DataFrame, find_spans: SpanFinder, kinds: Sequence[str]
) -> DataFrame:
    """Add the `spans` found in each `text`, sorted by start offset and then `kinds` order, and the `redacted` text."""

    @arrow_udf(from_arrow_type(FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        findings = [([], None)] * len(texts)
        for row, text, spans in find_spans(texts):
            if spans:
                spans = sorted(
                    spans,
                    key=lambda span: (span.start, kinds.index(span.kind), span.end),
                )
                findings[row] = spans, redact(text, spans)
        return pa.array(findings, FINDINGS_TYPE)

    result = scan(sanitize_text("text"))
    return documents.withColumns(
        {"spans": result["spans"], "redacted": coalesce(result["redacted"], "text")}
    )

"""PII detection using pattern recognizers and gradient-boosted trees.

Recognizers generate overlapping candidate spans. Valid e-mail addresses, IPv4 addresses, card numbers and
international phone numbers are strict matches and are always redacted. All other candidates are scored on their
format and context, and are redacted if their calibrated probability reaches the threshold for their kind.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txwatch.llm.boosting import BoostedTrees, logistic
from txwatch.llm.pii_candidates import (
    PREFILTER_REGEX,
    PII_KINDS,
    Candidate,
    extract_features,
    find_candidates,
)
from txwatch.llm.pii_examples import Example
from txwatch.llm.spans import Span, with_findings
from txwatch.llm.texts import iter_slices

N_TREES, DEPTH = 60, 5
HOLDOUT_INTERVAL = 4
SLICE_BYTES = 4 << 20
SCORING_BATCH_SIZE = 8192

# A model-scored span is never redacted if it is more likely not PII, and is never reported with probability 1.
LEAST_THRESHOLD, MOST_PROBABILITY = 0.5, 0.9999


@dataclass(frozen=True)
class PiiDetector:
    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(cls, examples: Sequence[Example], precision: float = 0.98) -> PiiDetector:
        """Train a detector to predict which candidates exactly match an annotation.

        `examples` are annotated texts or the output of `generate_synthetic_examples`. A quarter of them is held
        out to calibrate the probabilities and to select, for each kind, the lowest threshold that reaches
        `precision`. Scored candidates of a kind that never reaches it are not redacted.
        """
        candidates = [
            (i, candidate)
            for i, (text, _) in enumerate(examples)
            for candidate in find_candidates(text)[1]
        ]
        if not candidates:
            raise ValueError("The examples hold nothing to judge.")
        features = np.array(
            [
                extract_features(examples[i].text, candidate)
                for i, candidate in candidates
            ],
            float,
        )
        labels = np.array(
            [candidate[:3] in examples[i].spans for i, candidate in candidates], float
        )
        is_holdout = np.array([i % HOLDOUT_INTERVAL == 0 for i, _ in candidates])

        trees = BoostedTrees.fit(
            features[~is_holdout], labels[~is_holdout], N_TREES, DEPTH
        )
        trees = trees.calibrated(features[is_holdout], labels[is_holdout])
        probabilities = logistic(trees.log_odds(features))
        kinds = np.array([candidate.kind for _, candidate in candidates])
        holdout_masks = {kind: is_holdout & (kinds == kind) for kind in PII_KINDS}
        return cls(
            trees,
            {
                kind: _select_threshold(probabilities[mask], labels[mask], precision)
                for kind, mask in holdout_masks.items()
            },
        )

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans of each text. Candidates are scored in batches shared across texts."""
        strict_spans = []
        scored_spans = [[] for _ in texts]

        def iter_candidates() -> Iterator[tuple[int, Candidate]]:
            for row, text in enumerate(texts):
                strict_matches, loose_matches = find_candidates(text)
                strict_spans.append(
                    [
                        Span(kind, start, end, start)
                        for kind, start, end, _ in strict_matches
                    ]
                )
                yield from ((row, candidate) for candidate in loose_matches)

        candidates = iter_candidates()
        while batch := list(islice(candidates, SCORING_BATCH_SIZE)):
            features = np.array(
                [extract_features(texts[row], candidate) for row, candidate in batch],
                float,
            )
            for (row, (kind, start, end, _)), probability in zip(
                batch, logistic(self.trees.log_odds(features))
            ):
                if probability >= self.thresholds[kind]:
                    scored_spans[row].append(
                        Span(
                            kind,
                            start,
                            end,
                            start,
                            min(float(probability), MOST_PROBABILITY),
                        )
                    )
        return [
            strict + _select_disjoint_spans(scored, strict, len(text))
            for text, strict, scored in zip(texts, strict_spans, scored_spans)
        ]


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add the PII `spans` found in each full `text`, and the `redacted` text, in a single scan.

    Strict matches have probability 1 and are all kept. Overlaps between scored spans are resolved by longest span,
    then highest probability, then earliest start; a scored span fully covered by strict matches is dropped. A null
    or empty text has no spans and is left unchanged. Each row is scanned independently, including duplicates.
    Existing `spans` and `redacted` columns are replaced and all others are preserved. Empty input returns no rows.
    """

    def find_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        for row_slice in iter_slices(texts, SLICE_BYTES):
            indices = (
                np.flatnonzero(
                    pc.match_substring_regex(texts[row_slice], PREFILTER_REGEX)
                )
                + row_slice.start
            )
            matched_texts = texts.take(indices).to_pylist()
            yield from zip(
                indices.tolist(), matched_texts, detector.spans(matched_texts)
            )

    return with_findings(documents, find_spans, PII_KINDS)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in [
        LEAST_THRESHOLD,
        *np.unique(probabilities[probabilities > LEAST_THRESHOLD]),
    ]:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return float("inf")


def _select_disjoint_spans(
    scored_spans: list[Span], strict_spans: Iterable[Span], n_chars: int
) -> list[Span]:
    if not scored_spans:
        return []
    strict_mask = np.zeros(n_chars, bool)
    selected_mask = np.zeros(n_chars, bool)
    selected = []
    for span in strict_spans:
        strict_mask[span.start : span.end] = True
    for span in sorted(
        scored_spans,
        key=lambda span: (span.start - span.end, -span.probability, span.start),
    ):
        if (
            not strict_mask[span.start : span.end].all()
            and not selected_mask[span.start : span.end].any()
        ):
            selected_mask[span.start : span.end] = True
            selected.append(span)
    return selected

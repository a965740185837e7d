"""Trigram index for finding the texts that may match a regular expression (based on Cox, 2012).

A trigram is three UTF-8 bytes with ASCII letters lowercased, so one index serves patterns of either case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Set
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from txwatch.llm.texts import get_bytes_and_offsets

# A subpattern is expanded into its exact set of matches as long as the set has at most this many strings.
MAX_EXACT_STRINGS = 16
MAX_CHAR_CLASS_SIZE = 6


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over `parts`: AND if `needs_all`, otherwise OR. Each part is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset[TrigramQuery | bytes]

    def trigrams(self) -> set[bytes]:
        return {
            trigram
            for part in self.parts
            for trigram in (
                part.trigrams() if isinstance(part, TrigramQuery) else [part]
            )
        }


MATCH_ALL = TrigramQuery(True, frozenset())


def all_of(parts: Iterable[TrigramQuery | bytes]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match of `pattern` under `re.ASCII`."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def _as_query(described: Set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(described, TrigramQuery):
        return described
    minimal_strings = (
        string
        for string in described
        if not any(other in string for other in described - {string})
    )
    return any_of(
        all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in minimal_strings
    )


def _analyze_sequence(items: Iterable[tuple]) -> Set[bytes] | TrigramQuery:
    """Return the exact strings a sequence of regex nodes matches if few enough, else a query every match satisfies."""
    required, exact_strings = [], {b""}
    for analysis in (
        _analyze_node(opcode.name, argument) for opcode, argument in items
    ):
        if isinstance(analysis, TrigramQuery):
            required += _as_query(exact_strings), analysis
            exact_strings = {b""}
        elif len(exact_strings) * len(analysis) > MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode: str, argument) -> Set[bytes] | TrigramQuery:
    match opcode, argument:
        case "LITERAL", code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}
        case "IN", members if len(members) <= MAX_CHAR_CLASS_SIZE and all(
            kind.name == "LITERAL" for kind, _ in members
        ):
            return set().union(
                *(_analyze_node("LITERAL", code_point) for _, code_point in members)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
        case "SUBPATTERN", (_, added_flags, _, subpattern) if (
            not added_flags & re.UNICODE
        ):
            return _analyze_sequence(subpattern)
        case "BRANCH", (_, branches):
            analysis = list(map(_analyze_sequence, branches))
            is_exact = not any(isinstance(branch, TrigramQuery) for branch in analysis)
            return (
                set().union(*analysis) if is_exact else any_of(map(_as_query, analysis))
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            subpattern,
        ):
            if min_repeats:
                analysis = _analyze_sequence(list(subpattern) * min(min_repeats, 3))
                return (
                    analysis if min_repeats == max_repeats <= 3 else _as_query(analysis)
                )
            if max_repeats == 1 and not isinstance(
                analysis := _analyze_sequence(subpattern), TrigramQuery
            ):
                return analysis | {b""}
    return MATCH_ALL


class TrigramIndex:
    """Inverted index from each of the given `trigrams` to the sorted row indices of the `texts` containing it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._n_texts, trigrams = len(texts), sorted(trigrams)
        codes = np.array([int.from_bytes(trigram) for trigram in trigrams] + [1 << 24])
        is_prefix, is_suffix = np.zeros((2, 1 << 16), bool)
        is_prefix[codes[:-1] >> 8] = is_suffix[codes[:-1] & 0xFFFF] = True

        data, offsets = get_bytes_and_offsets(texts)
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        bigrams = data[:-1].astype(np.uint16) << 8 | data[1:]
        starts = np.flatnonzero(is_prefix.take(bigrams[:-1]))
        starts = starts[is_suffix.take(bigrams[starts + 1])]
        candidates = bigrams[starts].astype(np.int64) << 8 | data[starts + 2]
        code_idx = np.searchsorted(codes, candidates)
        rows = np.searchsorted(offsets, starts, side="right") - 1

        keys = np.unique(
            (code_idx * len(texts) + rows)[
                (codes[code_idx] == candidates) & (starts + 3 <= offsets[rows + 1])
            ]
        )
        posting_lists = np.split(
            keys % len(texts),
            np.searchsorted(keys, np.arange(1, len(trigrams)) * len(texts)),
        )
        self._postings = dict(zip(trigrams, posting_lists))

    def search(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the row indices that satisfy `query` by intersecting and merging posting lists."""
        if not isinstance(query, TrigramQuery):
            return self._postings[query]
        if not query.needs_all:
            return reduce(np.union1d, map(self.search, query.parts))
        rows = np.arange(self._n_texts)
        for part in query.parts:
            if len(rows):
                rows = np.intersect1d(rows, self.search(part), assume_unique=True)
        return rows

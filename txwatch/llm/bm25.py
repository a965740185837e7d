"""Term hashing and a BM25 inverted index over one shard of a text corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from txwatch.llm.texts import get_bytes_and_offsets

# A 32-bit entry packs the term hash (high bits) and term frequency (low bits). BM25 saturates well before 255.
COUNT_BITS, MOST_COUNT = 8, 255
TERM_BITS = 32 - COUNT_BITS

# Number of hash buckets for corpus document frequencies; rare terms share buckets.
FREQUENCY_BUCKETS = 1 << 20

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
INITIAL_QUERY_TERMS = 32

# Byte translation table that lowercases ASCII letters and maps non-alphanumeric ASCII to 0.
NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()
HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def build_term_entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of term entries, sorted within each document, and the document offsets into it.

    A term is a sequence of letters and digits, hashed from its length and its first and last eight bytes.
    """
    data, offsets = get_bytes_and_offsets(texts)
    normalized = np.insert(
        np.frombuffer(
            data.tobytes().translate(NORMALIZATION_TABLE) + bytes(8), np.uint8
        ),
        offsets,
        0,
    )
    in_term = normalized > 0
    boundaries = np.flatnonzero(in_term[1:] != in_term[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = (8 - np.minimum(lengths, 8)) * 8
    head = uint64_view[starts] << excess_bits
    tail = uint64_view[np.maximum(starts, ends - 8)] << excess_bits
    mixed = (head ^ (head >> 32)) * HASH_MULTIPLIERS[0] + tail + lengths
    term_hashes = (
        ((mixed ^ (mixed >> 32)) * HASH_MULTIPLIERS[1]) >> (64 - TERM_BITS)
    ).astype(np.int64)

    doc_keys = np.arange(len(offsets)) << TERM_BITS
    n_terms = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    keys, counts = np.unique(
        np.repeat(doc_keys[:-1], n_terms) | term_hashes, return_counts=True
    )
    return (keys << COUNT_BITS | np.minimum(counts, MOST_COUNT)).astype(
        np.uint32
    ), np.searchsorted(keys, doc_keys)


def frequency_bucket(entries: np.ndarray) -> np.ndarray:
    return (entries >> COUNT_BITS) & (FREQUENCY_BUCKETS - 1)


def inverse_document_frequency(doc_freq: np.ndarray, n_docs: int) -> np.ndarray:
    doc_freq = np.minimum(doc_freq, n_docs)
    return np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).astype(np.float32)


class Bm25Index:
    """Posting lists for one shard's documents, weighted using corpus-wide statistics."""

    def __init__(
        self,
        entries: np.ndarray,
        offsets: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ):
        self._n_texts = len(offsets) - 1
        self._bounds = offsets
        doc_ids = np.repeat(np.arange(self._n_texts, dtype=np.int32), np.diff(offsets))
        counts = (entries & MOST_COUNT).astype(np.float32)
        doc_lengths = np.bincount(doc_ids, counts, self._n_texts).astype(np.float32)
        length_norm = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * doc_lengths / mean_length
        )
        self._impacts = (
            idf[frequency_bucket(entries)]
            * counts
            * (SATURATION + 1)
            / (counts + length_norm[doc_ids])
        )

        by_term = np.sort(
            (entries >> COUNT_BITS).astype(np.int64) << 32 | np.arange(len(entries))
        )
        self._list_bounds = np.append(
            np.flatnonzero(np.diff(by_term >> 32, prepend=-1)), len(entries)
        )
        by_term &= 0xFFFFFFFF
        self._posted_texts, self._posted_impacts = (
            doc_ids[by_term],
            self._impacts[by_term],
        )

        # Map each entry to its posting list ID, or -1 if no other document in the shard contains the term.
        list_sizes = np.diff(self._list_bounds)
        self._lists = np.empty(len(entries), np.int32)
        self._lists[by_term] = np.repeat(
            np.where(list_sizes > 1, np.arange(len(list_sizes)), -1), list_sizes
        )

    def neighbours(self, seed: int, unused_mask: np.ndarray) -> Iterator[int]:
        """Yield every unused document that shares a term with `seed`, best matches first.

        The query starts with the seed's highest-impact terms and doubles in size when its matches are exhausted.
        The caller must clear `unused_mask` for each document it consumes.
        """
        seed_slice = slice(self._bounds[seed], self._bounds[seed + 1])
        query = self._lists[seed_slice][
            np.argsort(-self._impacts[seed_slice], kind="stable")
        ]
        query, n_queried = query[query >= 0], 0
        while n_queried < len(query):
            list_ids = query[n_queried : max(2 * n_queried, INITIAL_QUERY_TERMS)]
            n_queried += len(list_ids)
            scores = self._scores(list_ids) * unused_mask
            while scores[best := int(scores.argmax())] > 0:
                scores[best] = 0
                yield best

    def _scores(self, list_ids: np.ndarray) -> np.ndarray:
        ends = self._list_bounds[list_ids + 1]
        sizes = ends - self._list_bounds[list_ids]
        cumulative_sizes = sizes.cumsum()
        postings = (ends - cumulative_sizes).repeat(sizes) + np.arange(
            cumulative_sizes[-1]
        )
        return np.bincount(
            self._posted_texts[postings], self._posted_impacts[postings], self._n_texts
        )

"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from txwatch.llm.texts import iter_slices, sum_counters, sanitize_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Limits the size of the broadcast matrix, which takes 1 MiB per language.
MAX_LANGUAGES = 256

# Small enough to fit in the CPU cache, and to pack a row index and a bucket into 32 bits.
CHARS_PER_BLOCK = 1 << 15

# Lookup table for the Basic Multilingual Plane: lowercases letters and marks, and maps everything else to a space.
NORMALIZATION_TABLE = np.array(
    [
        ord(char.lower()[0] if unicodedata.category(char)[0] in "LM" else " ")
        for char in map(chr, range(1 << 16))
    ],
    np.uint16,
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: `languages` in code point order, each with a row of per-bucket `log_probabilities`."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(documents: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on the n-gram counts of each full `text`, labelled by `lang`. Rows are not deduplicated.

    Rows with a null in either column are skipped. If no rows remain, the model has no languages.
    """
    labelled = documents.filter("lang IS NOT NULL").select("lang", "text")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")

    def update_counters(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        language_indices = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        offsets = language_indices.astype(np.int64) * (BUCKETS + 1)
        np.add.at(counters, offsets + BUCKETS, 1)
        for row_indices, buckets, counts in count_ngrams(batch["text"]):
            np.add.at(counters, offsets[row_indices] + buckets, counts)

    texts = labelled.filter("text IS NOT NULL").withColumn(
        "text", sanitize_text("text")
    )
    counters = sum_counters(
        texts, len(languages) * (BUCKETS + 1), update_counters
    ).reshape(-1, BUCKETS + 1)
    observed_indices = np.flatnonzero(counters[:, BUCKETS])
    n_texts = counters[observed_indices, BUCKETS]
    counts = counters[observed_indices, :BUCKETS]

    # Ignore buckets unseen in training; otherwise smoothing would favour the language with the least text.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        tuple(languages[i] for i in observed_indices),
        np.log(n_texts / n_texts.sum()),
        log_probabilities,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred`, and its posterior probability as `score`.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no
    languages. Ties resolve to the first language. Rows are scored independently, including duplicates. Existing
    `lang_pred` and `score` columns are replaced and all others are preserved. Empty input produces no rows.
    """
    languages = model.languages
    log_priors = model.log_priors
    if not languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @arrow_udf("language STRING, posterior DOUBLE")
    def classify(texts: pa.Array) -> pa.Array:
        log_joint = np.tile(log_priors, (len(texts), 1))
        for row_indices, buckets, counts in count_ngrams(texts):
            row_starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
            log_joint[row_indices[row_starts]] += np.add.reduceat(
                broadcast_log_probs.value.take(buckets, axis=1) * counts,
                row_starts,
                axis=1,
            ).T
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predicted_languages = pa.array(languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(posteriors)], ["language", "posterior"]
        )

    prediction = classify(sanitize_text("text"))
    has_letter = col("text").rlike(r"\p{L}")
    return documents.withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, prediction["posterior"]).otherwise(0.0),
        }
    )


def count_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sparse text-by-bucket count matrix as blocks of (row indices, buckets, counts), sorted by row.

    A long text spans several blocks, whose counts must be summed.
    """
    for batch_slice in iter_slices(texts, CHARS_PER_BLOCK):
        code_points, row_indices = _normalize_texts(texts[batch_slice].to_pylist())
        for start in range(0, len(code_points), CHARS_PER_BLOCK):
            block = slice(start, start + CHARS_PER_BLOCK + MAX_NGRAM_LENGTH - 1)
            keys, counts = np.unique(
                _ngram_keys(code_points[block], row_indices[block]), return_counts=True
            )
            yield (keys >> BUCKET_BITS).astype(np.int64) + batch_slice.start, keys & (
                BUCKETS - 1
            ), counts


def _normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points, with a single space around each word, and each code point's row index."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
    normalized = np.where(
        code_points < len(NORMALIZATION_TABLE),
        NORMALIZATION_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    is_space = normalized == ord(" ")
    keep_mask = np.append(
        True, ~(is_space[1:] & is_space[:-1] & (row_indices[1:] == row_indices[:-1]))
    )
    return normalized[keep_mask], row_indices[keep_mask]


def _ngram_keys(code_points: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a packed (row, bucket) key per n-gram starting in a block. The input includes lookahead characters."""
    hashes = np.zeros(min(len(code_points), CHARS_PER_BLOCK), np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        last_chars = code_points[offset : offset + len(hashes)]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * HASH_MULTIPLIER
        start_rows = row_indices[: len(last_chars)]
        keys.append(
            (start_rows << BUCKET_BITS | hashes >> (32 - BUCKET_BITS))[
                start_rows == row_indices[offset : offset + len(last_chars)]
            ]
        )
    return np.concatenate(keys)

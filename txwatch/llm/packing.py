"""Sequence packing that groups lexically similar documents into the same training sequences.

The first scan collects term frequencies and sizes. The second tokenizes each document and routes it to a shard.
Each shard builds a BM25 index and greedily fills each context window with a seed document's unused neighbours.
The neighbour that overflows the window is split and its remainder seeds the next one, so only a shard's last
window can be partially filled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txwatch.llm import bm25, tokens
from txwatch.llm.texts import (
    get_bytes_and_offsets,
    to_binary_array,
    iter_slices,
    sum_counters,
    sanitize_text,
)

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, "
    "entry BIGINT, tokens BINARY"
)
TOKEN_BYTES = 4

TERM_SLICE_BYTES = 1 << 18
ENCODE_BATCH_BYTES = 48 << 20

# A document's topic is its minimum term hash (MinHash), so the chance of sharing a topic follows term overlap.
TOPIC_BUCKETS = 1 << 20

# Query time grows with the number of documents in a shard, so even an empty document counts as this many bytes.
MIN_DOCUMENT_BYTES = 512

# Each duplicate of a row is shifted by this fraction of the corpus, which spreads any number of them evenly.
REPEAT_STEP = (5**0.5 - 1) / 2


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    window: int = 2048,
    eos_id: int = 1,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize the `text` of each `doc_id` and split it into pieces packed into sequences of at most `window` tokens.

    Documents are encoded with the `tokenizers` file at `vocabulary_path` (by default the byte-level
    vocabulary in `$TOKENIZER_DIR`) and terminated with `eos_id`. Each piece holds `length` of the document's
    `doc_tokens` token ids, beginning at `start`, as little-endian 32-bit `tokens`. `offset` is its position
    in the sequence.

    Each shard holds about `shard_bytes` of text. Documents are sharded by topic, and a large topic or
    group of duplicates is spread across as many shards as it needs.

    A null or empty text is encoded as just `eos_id`, and a long text spans several sequences. Rows with a
    duplicate `doc_id`, including null, are all packed, each with its own `entry` number, and are never selected
    as each other's neighbours. Ties are broken by the smaller id. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )
    vocabulary = Path(vocabulary_path or tokens.default_vocabulary_path()).read_text(
        encoding="utf-8"
    )
    token_dtype = tokens.get_token_dtype(vocabulary)
    encoder_args = vocabulary, token_dtype, tokens.extract_merge_ranks(vocabulary)
    idf, mean_length, topic_offsets = _compute_corpus_statistics(texts)
    n_shards = max(1, -(-int(topic_offsets[-1]) // shard_bytes))
    sc = documents.sparkSession.sparkContext
    encoder_args, idf, topic_offsets = map(
        sc.broadcast, (encoder_args, idf, topic_offsets)
    )

    def tokenize_and_route(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokens.TokenEncoder(*encoder_args.value)
        hash_counts = Counter()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], ENCODE_BATCH_BYTES)
        ):
            token_ids = encoder.encode(rows["text"])
            for row_slice in iter_slices(rows["text"], TERM_SLICE_BYTES):
                entries, offsets = bm25.build_term_entries(rows["text"][row_slice])
                positions = _compute_corpus_positions(
                    _assign_topics(entries, offsets),
                    rows["lot"][row_slice].to_numpy(),
                    topic_offsets.value,
                    hash_counts,
                )
                yield pa.record_batch(
                    {
                        "shard": (positions * n_shards).astype(np.int32),
                        "doc_id": rows["doc_id"][row_slice],
                        "lot": rows["lot"][row_slice],
                        "ids": token_ids[row_slice].combine_chunks(),
                        "terms": to_binary_array(entries, offsets),
                    }
                )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("lot", "ascending")])
        entries, offsets = get_bytes_and_offsets(shard["terms"].combine_chunks())
        index = bm25.Bm25Index(
            entries.view(np.uint32), offsets // 4, idf.value, mean_length
        )
        lengths = pc.binary_length(shard["ids"]).to_numpy() // token_dtype.itemsize + 1
        order = compute_packing_order(
            index, lengths.tolist(), shard["doc_id"].to_pylist(), window
        )
        return _split_into_pieces(
            shard.drop_columns("terms").take(order), token_dtype, eos_id, window
        )

    routed = texts.withColumn("lot", xxhash64("doc_id", "text")).mapInArrow(
        tokenize_and_route,
        "shard INT, doc_id BIGINT, lot BIGINT, ids BINARY, terms BINARY",
    )
    return (
        routed.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `tokens`, and its pieces' `doc_ids` and `offsets` for attention masks.

    `n_tokens` is the unpadded length. Sequences are padded to `window` unless `n_tokens` is a power of two.
    """
    n_tokens = col("n_tokens")
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window) * TOKEN_BYTES
    ).cast("int")
    concatenated = aggregate(
        "pieces.tokens", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            concatenated, padded_bytes, lit(pad_id.to_bytes(TOKEN_BYTES, "little"))
        ).alias("tokens"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def compute_packing_order(
    index: bm25.Bm25Index, lengths: list[int], doc_ids: list[int | None], window: int
) -> list[int]:
    """Return the order in which a shard's documents are packed into its windows.

    The most recently added document is the seed. If it has no unused neighbour, the first unused document is next.
    """
    is_unused, order, window_doc_ids, window_tokens = (
        np.ones(len(lengths), bool),
        [],
        set(),
        0,
    )

    def add_document(doc_idx: int) -> bool:
        nonlocal window_tokens
        is_unused[doc_idx] = False
        order.append(doc_idx)
        n_full_windows, window_tokens = divmod(window_tokens + lengths[doc_idx], window)
        if n_full_windows:
            window_doc_ids.clear()
        window_doc_ids.add(doc_ids[doc_idx])
        return n_full_windows > 0

    for start_idx in range(len(lengths)):
        seed = None
        if is_unused[start_idx]:
            add_document(start_idx)
            while seed != order[-1]:
                seed = order[-1]
                for neighbour in index.neighbours(seed, is_unused):
                    if doc_ids[neighbour] not in window_doc_ids and add_document(
                        neighbour
                    ):
                        break
    return order


def _assign_topics(entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    min_hashes = np.append(entries, np.uint32(0))[offsets[:-1]] >> bm25.COUNT_BITS
    return np.where(np.diff(offsets) > 0, min_hashes % TOPIC_BUCKETS, 0)


def _compute_corpus_statistics(
    texts: DataFrame,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the corpus's inverse document frequencies, mean terms per document and byte offset of each topic."""
    section_ends = np.cumsum([bm25.FREQUENCY_BUCKETS, TOPIC_BUCKETS, 2])

    def update_counters(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        frequencies, topic_bytes, totals = np.split(counters, section_ends[:-1])
        for row_slice in iter_slices(batch["text"], TERM_SLICE_BYTES):
            entries, offsets = bm25.build_term_entries(batch["text"][row_slice])
            n_bytes = (
                pc.binary_length(batch["text"][row_slice]).to_numpy().astype(np.int64)
            )
            np.add.at(frequencies, bm25.frequency_bucket(entries), 1)
            np.add.at(
                topic_bytes,
                _assign_topics(entries, offsets),
                np.maximum(n_bytes, MIN_DOCUMENT_BYTES),
            )
            totals += len(n_bytes), int((entries & bm25.MOST_COUNT).sum())

    counters = sum_counters(
        texts.select("text"), int(section_ends[-1]), update_counters
    )
    frequencies, topic_bytes, (n_texts, n_terms) = np.split(counters, section_ends[:-1])
    mean_length = float(max(n_terms, 1) / max(n_texts, 1))
    return (
        bm25.inverse_document_frequency(frequencies, n_texts),
        mean_length,
        np.append(0, np.cumsum(topic_bytes)),
    )


def _compute_corpus_positions(
    topics: np.ndarray,
    row_hashes: np.ndarray,
    topic_offsets: np.ndarray,
    hash_counts: Counter,
) -> np.ndarray:
    """Return each document's position in the corpus, from 0 to 1, by mapping its hash into its topic's range."""
    duplicate_ranks = np.zeros(len(row_hashes))
    for row, row_hash in enumerate(row_hashes.tolist()):
        duplicate_ranks[row] = hash_counts[row_hash]
        hash_counts[row_hash] += 1
    low = topic_offsets[topics]
    high = topic_offsets[topics + 1]
    return (
        (low + (high - low) * (row_hashes / 2.0**64 + 0.5)) / topic_offsets[-1]
        + duplicate_ranks * REPEAT_STEP
    ) % 1


def _split_into_pieces(
    shard: pa.Table, token_dtype: np.dtype, eos_id: int, window: int
) -> pa.Table:
    """Concatenate the documents' tokens and split them at every document and window boundary."""
    token_ids, offsets = get_bytes_and_offsets(shard["ids"].combine_chunks())
    offsets //= token_dtype.itemsize
    token_stream = np.insert(
        token_ids.view(token_dtype).astype("<u4"), offsets[1:], eos_id
    )
    offsets += np.arange(len(offsets))
    boundaries = np.union1d(offsets, np.arange(0, offsets[-1], window))
    starts = boundaries[:-1]
    base_id = shard["shard"][0].as_py() << 32
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": base_id + starts // window,
            "offset": starts % window,
            "entry": base_id + doc_indices,
            "tokens": to_binary_array(token_stream, boundaries),
        }
    )

import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows
from txwatch.llm import bm25
from txwatch.llm.packing import assemble_sequences, pack_documents
from txwatch.llm.queries import packed_pieces
from txwatch.llm.tokens import (
    TokenEncoder,
    default_vocabulary_path,
    get_token_dtype,
    extract_merge_ranks,
)

FRAGMENTS = [*"  \n\t\u00a0\u3000.,!'a7é語😀", "  ", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary_path())


def load_encoder(path):
    vocabulary = Path(path).read_text(encoding="utf-8")
    return TokenEncoder(
        vocabulary, get_token_dtype(vocabulary), extract_merge_ranks(vocabulary)
    )


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(default_vocabulary_path())


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_pieces(pieces, key_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    encoded = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert encoded == [reference_token_ids(tokenizer, text)[:-1] for text in texts]


def test_unicode_encoding_matches_reference_tokenizer(tokenizer, encoder):
    texts = [
        f"a{char}'s {char}{char}  {char} 1{char}!\n{char}\n\n"
        for char in map(chr, [*range(0x600), 0x1E4D0])
    ]
    encoded = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert encoded == [reference_token_ids(tokenizer, text)[:-1] for text in texts]


def test_merge_ranks_are_none_when_ids_do_not_follow_merge_order():
    vocabulary = json.loads(Path(default_vocabulary_path()).read_text(encoding="utf-8"))
    assert (
        extract_merge_ranks(json.dumps(vocabulary))[b" the"]
        == vocabulary["model"]["vocab"]["Ġthe"]
    )
    vocabulary["model"]["merges"].reverse()
    assert extract_merge_ranks(json.dumps(vocabulary)) is None


def test_neighbour_ranking_matches_reference_bm25():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 25), "ta ne ri") for _ in range(60)]
    term_counts = [Counter(re.findall("[a-z]+", text)) for text in texts]
    doc_freq = Counter(term for tf in term_counts for term in tf)
    avg_length = np.mean([tf.total() for tf in term_counts])

    def score(tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_length)
        idf = {
            term: math.log(1 + (60 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            for term in term_counts[0]
        }
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in term_counts[0]
        )

    entries, bounds = bm25.build_term_entries(pa.array(texts))
    bucket_counts = np.bincount(
        bm25.frequency_bucket(entries), minlength=bm25.FREQUENCY_BUCKETS
    )
    index = bm25.Bm25Index(
        entries, bounds, bm25.inverse_document_frequency(bucket_counts, 60), avg_length
    )
    scores = [
        score(term_counts[row]) for row in index.neighbours(0, np.arange(60) >= 10)
    ]
    assert scores == pytest.approx(
        sorted(filter(None, map(score, term_counts[10:])), reverse=True)
    )


def test_packs_edge_cases_and_duplicate_rows_without_token_loss(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "one"),
        (None, "no id"),
        (20, "a <|endoftext|> b"),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, rows, "documents"), "tokens"),
        window=512,
        shard_bytes=100_000,
    )
    pieces = packed_df.collect()
    entries = group_pieces(pieces, "entry", "start").values()
    reassembled = [
        (
            group[0].doc_id,
            *np.frombuffer(b"".join(p.tokens for p in group), "<u4").tolist(),
        )
        for group in entries
    ]
    assert Counter(reassembled) == Counter(
        (doc_id, *reference_token_ids(tokenizer, text)) for doc_id, text in rows
    )
    assert all(
        group[-1].offset + group[-1].length <= 512
        for group in group_pieces(pieces, "sequence_id", "offset").values()
    )


def test_sequences_group_documents_by_topic(spark):
    rng = random.Random(2)
    topics = ["ta ne", "so lu", "ka mi", "do ve"]
    texts = [generate_text(rng, 20, topics[doc_id % 4]) for doc_id in range(200)]
    sequences = group_pieces(
        pack_documents(documents(spark, texts), window=256).collect(),
        "sequence_id",
        "offset",
    )
    assert len(sequences) > 30
    assert (
        sum(
            len({piece.doc_id % 4 for piece in group}) > 1
            for group in sequences.values()
        )
        <= 3
    )


def test_duplicates_are_balanced_across_shards_regardless_of_input_partitioning(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 100)] * 600 + [
        generate_text(rng, 100) for _ in range(300)
    ]
    first, second = (
        sorted(
            pack_documents(
                documents(spark, texts).repartition(n), shard_bytes=100_000
            ).collect()
        )
        for n in (1, 5)
    )
    assert first == second
    shard_sizes = Counter(
        piece.sequence_id >> 32 for piece in first if piece.start == 0
    )
    assert len(shard_sizes) >= 5 and max(shard_sizes.values()) < 1.5 * min(
        shard_sizes.values()
    )


@pytest.mark.parametrize("n_words, padded", [(3, 4), (4, 16), (15, 16)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, n_words, padded):
    pieces_df = pack_documents(documents(spark, [" a" * n_words]), window=16)
    (sequence,) = assemble_sequences(pieces_df, window=16, pad_id=9).collect()
    assert np.frombuffer(sequence.tokens, "<u4")[n_words:].tolist() == [1] + [9] * (
        padded - n_words - 1
    )
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        n_words + 1,
        [0],
        [0],
    )


def test_other_vocabularies_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  WORDS", ""]
    encoded = load_encoder(path).encode(pa.array(texts)).to_pylist()
    expected = [
        reference_token_ids(Tokenizer.from_file(path), text)[:-1] for text in texts
    ]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == expected


def test_handles_empty_input_or_empty_texts(spark):
    assert pack_documents(documents(spark, [])).count() == 0
    assert [
        piece.length for piece in pack_documents(documents(spark, [None, ""])).collect()
    ] == [1, 1]


def test_stored_documents_are_packed_with_one_partial_sequence(
    spark, small_dir, tokenizer
):
    pieces = packed_pieces(spark, small_dir).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for row in read_rows(small_dir, "documents"):
        ids, doc_pieces = (
            np.array(reference_token_ids(tokenizer, row["text"]), "<u4"),
            pieces_by_doc[row["doc_id"]],
        )
        assert (
            sum(piece.length for piece in doc_pieces)
            == doc_pieces[0].doc_tokens
            == len(ids)
        )
        assert all(
            piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
            for piece in doc_pieces
        )
    lengths = [
        group[-1].offset + group[-1].length
        for group in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert set(sorted(lengths)[1:]) == {2048}

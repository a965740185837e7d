"""Batch tokenization that produces exactly the token ids defined by a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from txwatch.llm.texts import get_bytes_and_offsets, to_binary_array, iter_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 20
WORDS_PER_CALL = 64

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fall back to `tokenizers` for longer runs, or for characters beyond Latin, Greek and Cyrillic,
# where Unicode versions differ.
LONGEST_PLAIN_RUN = 4096
RARE_CHARACTER = re.compile(r"[^\x00-\u052f]")

# First bytes of characters that cannot be whitespace: ASCII letters and digits, and most UTF-8 lead bytes.
IS_WORD_START_BYTE = np.array(
    [
        bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def get_token_dtype(vocabulary_json: str) -> np.dtype:
    """Return uint16 if it can hold every token id, otherwise uint32."""
    return np.dtype(
        "<u2"
        if max(Tokenizer.from_str(vocabulary_json).get_vocab().values()) < 1 << 16
        else "<u4"
    )


def extract_merge_ranks(vocabulary_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids for use as `tiktoken` merge ranks, or return None if the vocabulary is incompatible.

    The vocabulary must be a plain byte-level BPE in which merging by lowest id gives the same encoding. This
    holds when ids follow merge order and each token's own bytes encode to that single token.
    """
    tokenizer = Tokenizer.from_str(vocabulary_json)
    model = json.loads(vocabulary_json)["model"]
    pre_tokenizer = tokenizer.pre_tokenizer
    alphabet = set(ByteLevel.alphabet())
    is_plain_bpe = (
        isinstance(tokenizer.model, BPE)
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or tokenizer.model.ignore_merges)
        and model["vocab"].keys() >= alphabet
        and all(map(_stays_within_word, tokenizer.get_added_tokens_decoder().values()))
    )
    if not is_plain_bpe:
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokenize = tokenizer.model.tokenize
    ids = [model["vocab"].get(token, -1) for token in merged]
    if any(left >= right for left, right in pairwise(ids)) or any(
        len(tokenize(token)) > 1 for token in merged
    ):
        return None

    # Byte-level BPE maps printable bytes to themselves and the rest to consecutive code points after Latin-1.
    extra_code_points = count(256)
    byte_decoder = {
        byte if chr(byte) in alphabet else next(extra_code_points): byte
        for byte in range(256)
    }
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in (*alphabet, *merged)
    }


class TokenEncoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`, with ids packed as `dtype`.

    A vocabulary supported by `extract_merge_ranks` never merges across the space before a word. In that case
    each distinct word in a batch is encoded once, using the faster `tiktoken` where possible.
    """

    def __init__(
        self, vocabulary_json: str, dtype: np.dtype, ranks: dict[bytes, int] | None
    ):
        self._vocabulary_json = vocabulary_json
        self._ranks = ranks
        self.dtype = dtype
        if ranks:
            self._added = {
                added["content"]: added["id"]
                for added in json.loads(vocabulary_json)["added_tokens"]
            }
            self._merger = tiktoken.Encoding(
                "by rank",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=self._added,
            )
            tokens = ranks | self._added
            self._token_bytes = np.bincount(
                list(tokens.values()), list(map(len, tokens))
            ).astype(np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ChunkedArray:
        """Encode each text as one binary value of packed token ids."""
        chunks = [texts[row_slice] for row_slice in iter_slices(texts, SLICE_BYTES)]
        if not self._ranks:
            ids = (
                [self._ids(text).tobytes() for text in chunk.to_pylist()]
                for chunk in chunks
            )
            return pa.chunked_array(ids, pa.binary())
        splits = list(map(_split_before_words, chunks))
        word_dict = (
            pa.chunked_array([words for words, _ in splits], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        word_tokens = self._encode_words(word_dict.dictionary)
        encoded = []
        cursor = 0
        for words, text_offsets in splits:
            ids, offsets = get_bytes_and_offsets(
                word_tokens.take(word_dict.indices[cursor : cursor + len(words)])
            )
            encoded.append(to_binary_array(ids, offsets[text_offsets]))
            cursor += len(words)
        return pa.chunked_array(encoded, pa.binary())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
        )

    def _run_ids(self, run: str) -> np.ndarray:
        if (
            len(run) > LONGEST_PLAIN_RUN
            or RARE_CHARACTER.search(run)
            or any(added in run for added in self._added)
        ):
            return self._ids(run)
        return self._merger.encode_to_numpy(run, disallowed_special=()).astype(
            self.dtype
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching space-prefixed ones into runs and recovering word boundaries from token lengths."""
        data, offsets = get_bytes_and_offsets(words)
        is_run_start = ~_word_boundary_mask(data, offsets)[offsets]
        is_run_start[::WORDS_PER_CALL] = True
        runs = (
            str(data[start:end], "utf-8")
            for start, end in pairwise(offsets[is_run_start].tolist())
        )
        ids = np.concatenate([np.zeros(0, self.dtype), *map(self._run_ids, runs)])
        return to_binary_array(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right"),
        )


def _stays_within_word(added: AddedToken) -> bool:
    is_plain = (
        added.content.isascii()
        and " " not in added.content
        and not added.content[0].isalnum()
    )
    return is_plain and not (added.lstrip or added.rstrip)


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking each space that precedes a word within the same value."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    mask = np.zeros(len(data) + 1, bool)
    mask[spaces] = IS_WORD_START_BYTE[data[spaces + 1]]
    mask[offsets - 1] = False
    return mask


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space, returning the words and each text's offset into them."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = _word_boundary_mask(data, offsets)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)

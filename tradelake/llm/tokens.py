"""Batch encoding of text columns into token IDs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tradelake.llm.arrays import (
    build_binary_column,
    flatten_bytes,
    flatten_lists,
    build_list_column,
    lengths_to_offsets,
    chunk_ranges,
)

_BYTES_PER_CALL = 1 << 16
_WORDS_PER_STRING = 100


class ColumnEncoder:
    """Encode a text column, producing the same IDs as encoding each text without special tokens.

    With a byte-level tokenizer, texts are split into words and each distinct word is encoded once. This is several
    times faster and avoids loading very long texts into the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _supports_wordwise_encoding(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and each text's offset into them. Texts must be valid UTF-8."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_column(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids.to_numpy(), word_offsets[np.searchsorted(boundaries, offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words that meet at a word boundary, encode them together, and split the IDs by byte offset."""
        data, offsets = flatten_bytes(words)
        is_split_point = ~_word_boundaries(data)[offsets]
        is_split_point[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_each(build_binary_column(data, offsets[is_split_point]))
        return build_list_column(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start, end in chunk_ranges(flatten_bytes(texts)[1], _BYTES_PER_CALL):
            strings = texts[start:end].cast(pa.string()).to_pylist()
            batch = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            encoded += [np.array(encoding.ids, np.uint32) for encoding in batch]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map exactly to the input bytes and never cross a boundary from ``_word_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(
            _word_boundaries(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in added_tokens
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag positions between a visible character and a space, or an ASCII letter and a comma, period or newline.

    Only one- and two-byte visible characters are recognised. A missed boundary affects speed but not correctness.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > ord(" ")) & (before <= ord("~"))
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_delimiter = (after == ord(",")) | (after == ord(".")) | (after == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible & (after == ord(" "))) | (is_letter & is_delimiter)
    return is_boundary


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths indexed by token ID. Byte-level tokens use one character per byte; added ones are verbatim."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths

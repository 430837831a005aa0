"""Tokenize Arrow text arrays into words, and words into character n-grams."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgermill.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    sizes_to_row_indices,
    window_keys,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Lookup tables of word bytes, applied after ASCII lowercasing. All three include every non-ASCII byte.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[a-z0-9\x80-\xFF]")
ALPHABETIC = _byte_class(rb"[a-z\x80-\xFF]")


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as a flat array of ``ids`` into ``vocabulary``.

    ``bounds`` holds the index at which each text's words start. ``starts`` and ``ends`` are the words' byte offsets
    in the concatenated texts, and ``offsets`` are the byte offsets of the texts themselves.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_row_indices(self.counts())


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize into runs of ``word_bytes``. Null texts produce no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = b"".join(texts.to_pylist()).lower()
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(np.frombuffer(data, np.uint8)[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends, offsets
    )


def split_unicode_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Like :func:`split_words`, but lowercase all letters and, outside ASCII, keep only letters and marks."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7F]", " "),
        word_bytes,
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )


class WordCharacters:
    """The code points of a vocabulary, with each word padded by one space on both sides."""

    def __init__(self, vocabulary: pa.Array):
        self.lengths = pc.utf8_length(vocabulary.cast(pa.large_string())).to_numpy() + 2
        self._starts = sizes_to_offsets(self.lengths)
        padded = b" " + b"  ".join(vocabulary.to_numpy(False)) + b" "
        self._characters = np.frombuffer(padded.decode().encode("utf-32-le"), "<u4")

    def grams(
        self, size: int, word_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of each ``size``-character n-gram in ``word_ids``, except padding unigrams."""
        word_ids = np.arange(len(self.lengths)) if word_ids is None else word_ids
        margin = int(size == 1)
        counts = np.maximum(self.lengths[word_ids] - size + 1 - 2 * margin, 0)
        range_indices, starts = expand_ranges(self._starts[word_ids] + margin, counts)
        return word_ids[range_indices], window_keys(self._characters, starts, size)

"""Vectorized word tokenization into UTF-8 byte spans, without creating Python strings."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.support.arrays import (
    hash_spans,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)

# Character classes, ordered so that a tokenizer can select its word characters with a single `>=`.
SPACE, SYMBOL, DIGIT, MARK, LETTER = range(5)
SPACE_BYTE = ord(" ")
_PADDING = np.full(8, SPACE_BYTE, np.uint8)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. All non-word bytes in `data` are spaces.

    Text `n` contains the words from index `first[n]` to `first[n + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return run_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow string array."""
        lengths = self.ends[indices] - self.starts[indices]
        return to_strings(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )


def blank_separated(texts: pa.Array) -> WordSpans:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    data, offsets = _concat_with_padding(pc.ascii_lower(texts))
    is_whitespace = (data == SPACE_BYTE) | ((data >= ord("\t")) & (data <= ord("\r")))
    return _words(data, offsets, ~is_whitespace)


def alphanumeric(texts: pa.Array) -> WordSpans:
    """Tokenize into lowercase sequences of Unicode letters, combining marks and digits."""
    data, offsets = _concat_with_padding(pc.utf8_lower(texts))
    return _words(data, offsets, byte_classes(data) >= DIGIT)


def alphabetic(texts: pa.Array) -> WordSpans:
    """Tokenize into lowercase sequences of Unicode letters and combining marks."""
    data, offsets = _concat_with_padding(pc.utf8_lower(texts))
    return _words(data, offsets, byte_classes(data) >= MARK)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets, without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. `data` must be valid UTF-8."""
    table = _character_classes()
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = data[lead_offsets] & (0x7F >> widths)
    for i in (1, 2, 3):
        has_more = widths > i
        code_points[has_more] = (
            code_points[has_more] << 6 | data[lead_offsets[has_more] + i] & 0x3F
        )
    classes[data >= 0x80] = np.repeat(table[code_points], widths)
    return classes


@cache
def _character_classes() -> np.ndarray:
    by_category = {"L": LETTER, "M": MARK, "N": DIGIT}
    classes = (
        (
            SPACE
            if char.isspace()
            else by_category.get(unicodedata.category(char)[0], SYMBOL)
        )
        for char in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(classes, np.uint8)


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets, with a space before each text and padding after the last."""
    data, offsets = to_bytes(pc.binary_replace_slice(texts.fill_null(""), 0, 0, " "))
    return np.concatenate([data, _PADDING]), offsets


def _words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> WordSpans:
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    masked_data = (data - np.uint8(SPACE_BYTE)) * in_word + np.uint8(SPACE_BYTE)
    return WordSpans(masked_data, starts, ends, np.searchsorted(starts, offsets))

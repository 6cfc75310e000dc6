"""Token ids from a byte-level BPE tokenizer, encoding each distinct word only once.

Such a tokenizer never merges a word with the whitespace or punctuation that follows it. Splitting
texts at those boundaries and concatenating the ids of the pieces therefore gives the same result
as encoding the whole texts.
"""

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.support.arrays import (
    bounded_slices,
    lengths_to_offsets,
    to_list_array,
)
from tallyhouse.llm.support.words import (
    SPACE_BYTE,
    SPACE,
    byte_classes,
    to_bytes,
    to_strings,
)

WORD_CACHE_BYTES = 8 << 20
ENCODE_BATCH_BYTES = 32 << 10
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)


def check_byte_level(definition: str) -> None:
    """Raise ValueError if splitting at words could change the ids of a tokenizer, given as JSON."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _word_boundary_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in config["added_tokens"]
    )
    if not splits_at_words or spans_words or config["normalizer"]:
        raise ValueError("the tokenizer must be a plain byte-level BPE")


class WordwiseEncoder:
    """Encodes chunks of texts, caching the token ids of each new word until the cache is full."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # The vocabulary represents each byte as one character, except in added tokens.
        vocabulary = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._n_bytes[token_id] = len(token.content.encode())
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = to_bytes(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_strings(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side, which is the chunk's words.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = bounded_slices(
            pc.binary_length(uncached).to_numpy(), ENCODE_BATCH_BYTES
        )
        ids = pa.concat_arrays(
            [self._ids, *[self._tokenize(uncached[batch]) for batch in batches]]
        )
        if self._words.nbytes < WORD_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        return ids.take(indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Encode words as concatenated text for speed, splitting only where two could merge."""
        data, offsets = to_bytes(words)
        segments = to_strings(
            data, offsets[~_word_boundary_mask(data)[offsets]]
        ).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )
        ids = np.concatenate([encoding.ids for encoding in encodings]).astype(np.uint32)
        return to_list_array(
            ids,
            np.diff(np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), offsets)),
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordwiseEncoder:
    """Return one encoder per worker, so that its tasks share the cache of common words."""
    return WordwiseEncoder(definition)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, 0 through `len(data)`, that no token can span."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] = ((after == SPACE_BYTE) | (after == ord("\n"))) & (
        byte_classes(data)[:-1] != SPACE
    )
    punct_indices = np.flatnonzero((after == ord(".")) | (after == ord(",")))
    is_boundary[punct_indices + 1] = _IS_ALPHANUMERIC[before[punct_indices]]
    return is_boundary

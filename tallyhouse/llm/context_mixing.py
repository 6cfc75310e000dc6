"""A NumPy context-mixing text model, as in the PAQ compressors (Mahoney, 2005).

Text is encoded as 4-bit symbols, with frequent bytes taking a single symbol, and each symbol is
modeled as four binary decisions. Several contexts predict each decision from their own counts. A
mixer combines their logits using a weight set selected by a gate, and an adaptive probability map
refines the result. Both are updated online after every decision.

To vectorize this sequential process, texts are split into lanes that are processed in lockstep.
Every lane starts from the same trained state, so a text's score is independent of the other texts
in its batch.
"""

from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.support.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    distinct,
    enumerate_runs,
    hash_spans,
    gather_into,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    take_runs,
)
from tallyhouse.llm.support.words import SPACE_BYTE, WordSpans
from tallyhouse.llm.symbol_runs import LOGIT_STEP, RUN_SYMBOLS, Runs

# The contexts are the last three symbols, the last five symbols, the current word prefix, and that
# prefix combined with the previous word.
SYMBOL_ORDERS = (3, 5)
N_CONTEXTS = len(SYMBOL_ORDERS) + 2
# Start offsets of a word's first runs, for the two word contexts. These runs are short to limit
# skew: many words follow the same context, and all runs of a context go to one shard.
WORD_CUTS, PAIR_CUTS = (0, 2, 4), (0, 1)
N_SYMBOLS = 16
LANE_SYMBOLS = 768
# Number of symbols before a lane that are read only to initialize its symbol contexts.
LEAD_IN = max(SYMBOL_ORDERS)
# The gate is the symbol's offset within its word, capped at this many distinct values.
N_GATES = 8
MAP_BINS = 8
MIXER_RATE = 0.01
MAP_RATE = 0.02
TUNING_RATE_SCALES = (5, 5, 5, 3, 3, 2, 1)
# Block size, in symbols, for vectorizing work that does not depend on the previous step.
BLOCK_SYMBOLS = 1 << 14

# End-of-text sentinel. This byte never occurs in UTF-8.
_END_OF_TEXT = 0xFF
# Flags for the last symbol of a space and of the sentinel, and the padding value for short codes.
_ENDS_WORD, _ENDS_TEXT, _UNUSED = 0x10, 0x20, 0xFF
_BITS = (np.arange(N_SYMBOLS)[:, None] >> np.arange(3, -1, -1) & 1).astype(np.float32)
_MAX_PROBABILITY = 0.9999


class Lanes(NamedTuple):
    """Symbol sequences stored as columns, longest first, with the source text index of each.

    `carried` is a single row holding the within-word offset of each lane's first symbol.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    carried: np.ndarray

    def take(self, indices: np.ndarray) -> "Lanes":
        """Select the lanes at `indices`, which must be in ascending order."""
        return Lanes(*(values.take(indices, axis=-1) for values in self))

    @property
    def n_active(self) -> np.ndarray:
        """The number of active lanes at each step."""
        return np.searchsorted(-self.lengths, -np.arange(self.lengths[0]))

    @property
    def active(self) -> np.ndarray:
        """A (step, lane) mask that is true where the lane still has symbols."""
        return np.arange(self.lengths[0], dtype=np.int16)[
            :, None
        ] < self.lengths.astype(np.int16)

    @property
    def gates(self) -> np.ndarray:
        """The index of the mixer weight set for each step and lane."""
        in_word = (self.symbols[LEAD_IN:-1] < _ENDS_WORD).view(np.uint8)
        gates = np.zeros((len(in_word) + 1, len(self.lengths)), np.uint8)
        gates[0] = np.minimum(self.carried[0], N_GATES - 1)
        for _ in range(N_GATES - 1):
            np.multiply(gates[:-1] + 1, in_word, out=gates[1:])
        return gates.clip(np.uint8(0), np.uint8(N_GATES - 1))


class Alphabet(NamedTuple):
    """A variable-length code: one symbol for 14 byte values, two for 16, three for the rest."""

    codes: np.ndarray

    @classmethod
    def by_frequency(cls, byte_counts: np.ndarray) -> "Alphabet":
        """Build an alphabet from 256 byte counts, giving the most frequent bytes short codes."""
        ranked_bytes = np.argsort(-byte_counts, kind="stable")
        codes = np.array(
            [[15, byte >> 4, byte & 15, _UNUSED] for byte in range(256)], np.uint8
        )
        codes[ranked_bytes[:30]] = _UNUSED
        codes[ranked_bytes[:14], 0] = np.arange(14)
        codes[ranked_bytes[14:30], 0], codes[ranked_bytes[14:30], 1] = 14, np.arange(16)
        for byte, flag in [(SPACE_BYTE, _ENDS_WORD), (_END_OF_TEXT, _ENDS_TEXT)]:
            codes[byte, np.count_nonzero(codes[byte] != _UNUSED) - 1] |= flag
        return cls(codes)

    def lanes(self, words: WordSpans) -> Lanes:
        """Encode texts into lanes, with one space after each word and an end-of-text sentinel."""
        in_word = words.data != SPACE_BYTE
        data = words.data[1:][in_word[1:] | in_word[:-1]]
        data = np.insert(data, np.cumsum(encode_texts(words) - 1), _END_OF_TEXT)
        padded = self.codes.view(np.uint32).ravel()[data].tobytes()
        encoded = np.frombuffer(padded.translate(None, bytes([_UNUSED])), np.uint8)
        n_symbols = np.diff(np.flatnonzero(encoded >= _ENDS_TEXT), prepend=-1)
        text_starts = lengths_to_offsets(n_symbols)[:-1]
        stream = np.insert(
            encoded & _ENDS_TEXT - 1, np.repeat(text_starts, LEAD_IN), _ENDS_WORD
        )
        text_ids, chunk_idx = enumerate_runs(-(-n_symbols // LANE_SYMBOLS))
        lengths = np.minimum(
            n_symbols[text_ids] - chunk_idx * LANE_SYMBOLS, LANE_SYMBOLS
        )
        order = np.argsort(-lengths, kind="stable")
        starts = text_starts[text_ids] + text_ids * LEAD_IN + chunk_idx * LANE_SYMBOLS
        windows = sliding_window_view(
            np.pad(stream, (0, LANE_SYMBOLS)), LEAD_IN + lengths.max()
        )
        word_offsets = _offsets_in_word(
            encoded, text_starts[text_ids] + chunk_idx * LANE_SYMBOLS
        )[None, order]
        return Lanes(
            windows[starts[order]].T.copy(),
            lengths[order],
            text_ids[order],
            word_offsets,
        )


@dataclass
class ContextMixer:
    """A trained mixer whose `weights` and `corrections` are the initial state of every lane.

    Its inputs are lanes and their `logits`: the output of `run_logits` for each context and
    symbol, in the same layout as the indices returned by `context_cells`.
    """

    alphabet: Alphabet
    weights: np.ndarray = field(
        default_factory=lambda: np.full(
            (N_GATES, N_CONTEXTS, 4), 1 / N_CONTEXTS, np.float32
        )
    )
    corrections: np.ndarray = field(
        default_factory=lambda: np.zeros((4, MAP_BINS), np.float32)
    )

    def bits(self, lanes: Lanes, logits: np.ndarray) -> np.ndarray:
        """Return the code length of each text, in bits."""
        return np.bincount(lanes.texts, self._read(lanes, logits, pace=1)[0])

    def learn_start(
        self, lanes: Lanes, logits: np.ndarray, lane_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `weights` and `corrections` tuned on lanes held out from the logits' counts.

        The lanes in `lane_ids` are assigned round-robin to the tuning steps, so all are used.
        """
        model = ContextMixer(self.alphabet, self.weights, self.corrections)
        step_starts = lengths_to_offsets(lanes.n_active)[:, None]
        for step, rate_scale in enumerate(TUNING_RATE_SCALES):
            minibatch_ids = lane_ids[step % len(lane_ids) :: len(TUNING_RATE_SCALES)]
            minibatch = lanes.take(minibatch_ids)
            inputs = logits.take(
                (step_starts[: minibatch.lengths[0]] + minibatch_ids)[minibatch.active],
                axis=1,
            )
            _, weights, corrections = model._read(minibatch, inputs, rate_scale)
            model.weights, model.corrections = weights.mean(0), corrections.mean(0)
        return model.weights, model.corrections

    def _read(
        self, lanes: Lanes, logits: np.ndarray, pace: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lane's code length in bits and its final weights and corrections.

        `pace` scales the learning rates. A symbol's four decisions have separate weights and
        corrections, so processing them together is equivalent to processing them sequentially.
        """
        n_lanes = len(lanes.lengths)
        n_active = lanes.n_active
        active = lanes.active
        weights = np.tile(self.weights, (n_lanes, 1, 1, 1))
        corrections = np.tile(self.corrections, (n_lanes, 1, 1))
        costs = np.zeros(n_lanes)
        gates = lanes.gates
        starts = lengths_to_offsets(n_active)
        for steps in bounded_slices(n_active, BLOCK_SYMBOLS):
            mask = active[steps]
            offsets = starts[steps.start : steps.stop + 1]
            lane_ids = np.broadcast_to(np.arange(n_lanes), mask.shape)[mask]
            bits = _BITS.take(lanes.symbols[LEAD_IN:][steps][mask] & 15, axis=0).ravel()
            inputs = logits[:, offsets[0] : offsets[-1]].view(np.int8)
            step_ranges = list(pairwise((offsets - offsets[0]).tolist()))
            mixed_probs = _mix(
                weights,
                N_GATES * lane_ids + gates[steps][mask],
                inputs,
                bits,
                step_ranges,
                pace,
            )
            probs = 1 - np.abs(
                _refine(corrections, mixed_probs, bits, step_ranges, pace)
            )
            log_probs = np.log2(probs[0::4] * probs[1::4] * probs[2::4] * probs[3::4])
            costs -= np.bincount(lane_ids, log_probs, n_lanes)
        return costs, weights, corrections


def _mix(
    weights: np.ndarray,
    weight_set_ids: np.ndarray,
    logits: np.ndarray,
    bits: np.ndarray,
    turns: list[tuple[int, int]],
    pace: float,
) -> np.ndarray:
    """Return P(bit = 1) for each decision, updating `weights` in place after each step."""
    mixed_probs = np.empty_like(bits)
    # Gathering a weight set as one value and transposing four weights at a time is much faster.
    packed_weights = weights.reshape(-1).view(f"V{weights[0, 0].nbytes}")
    half, slope, amplitude, learning_rate = _as_arrays(
        0.5, LOGIT_STEP / 2, 0.5 * _MAX_PROBABILITY, pace * MIXER_RATE * LOGIT_STEP
    )
    for start, end in turns:
        set_ids = weight_set_ids[start:end]
        decisions = slice(4 * start, 4 * end)
        gathered = packed_weights.take(set_ids, mode="wrap")
        by_context = gathered.view(np.complex128).reshape(-1, N_CONTEXTS).T
        step_weights = by_context.copy().view(np.float32)
        inputs = logits[:, decisions].astype(np.float32)
        probs = np.add.reduce(step_weights * inputs, out=mixed_probs[decisions])
        probs *= slope
        np.tanh(probs, out=probs)
        probs *= amplitude
        probs += half
        inputs *= learning_rate * (bits[decisions] - probs)
        step_weights += inputs
        for row, updated in zip(by_context, step_weights.view(np.complex128)):
            row[:] = updated
        packed_weights[set_ids] = gathered
    return mixed_probs


def _refine(
    corrections: np.ndarray,
    mixed_probs: np.ndarray,
    bits: np.ndarray,
    turns: list[tuple[int, int]],
    pace: float,
) -> np.ndarray:
    """Return each refined probability's residual, updating `corrections` in place at each step."""
    flat_corrections = corrections.reshape(-1)
    bin_offsets = np.arange(0, corrections.size, MAP_BINS)
    bins = np.concatenate([bin_offsets[: 4 * (end - start)] for start, end in turns])
    bins += (mixed_probs * MAP_BINS).astype(np.int64)
    residuals = bits - mixed_probs
    complement_probs = 1 - mixed_probs
    learning_rate, clip_min, clip_max = _as_arrays(pace * MAP_RATE, -0.9, 0.9)
    for start, end in turns:
        decisions = slice(4 * start, 4 * end)
        step_bins = bins[decisions]
        residual = residuals[decisions]
        correction = flat_corrections.take(step_bins, mode="wrap")
        residual -= correction * mixed_probs[decisions] * complement_probs[decisions]
        correction += learning_rate * residual
        flat_corrections[step_bins] = correction.clip(
            clip_min, clip_max, out=correction
        )
    return residuals


def _as_arrays(*values: float) -> list[np.ndarray]:
    """Convert scalars to arrays up front so NumPy does not convert them on every use."""
    return [np.array(value, np.float32) for value in values]


def encode_texts(words: WordSpans) -> np.ndarray:
    """Return each text's length in bytes, including a space after each word and the sentinel."""
    return np.diff(lengths_to_offsets(words.ends - words.starts + 1)[words.first]) + 1


def count_bytes(words: WordSpans) -> np.ndarray:
    """Count occurrences of each byte value in `words`, with one space after each word."""
    counts = np.bincount(words.data, minlength=256)
    counts[SPACE_BYTE] = len(words.starts)
    return counts


def context_cells(
    lanes: Lanes, values: np.ndarray | None = None
) -> tuple[Runs, np.ndarray]:
    """Return the sorted distinct runs and each lane symbol's index into the runs' symbols.

    The index array has one row per context, listing the symbols of all active lanes in step-major
    order. If 32-bit `values` are given for the runs' symbols, it holds those instead of indices.
    """

    def lookup(indices: np.ndarray) -> np.ndarray:
        return indices.astype(np.int32) if values is None else values[indices]

    _, word_contexts = _word_contexts(lanes)
    histories = _build_histories(lanes)
    symbol_contexts = _symbol_contexts(_factorize_in_place(histories))
    parts = [context.runs for context in symbol_contexts + word_contexts]
    runs, run_ids = Runs.joined(parts).unique()
    starts = lengths_to_offsets(runs.lengths).astype(np.int32)[run_ids]
    starts = np.split(starts, np.cumsum([len(part.cells) for part in parts]))
    result = np.empty((N_CONTEXTS, len(histories)), np.int32)
    for row, context in enumerate(symbol_contexts):
        gather_into(lookup(starts[row][context.of_history]), histories, result[row])
    del histories, run_ids

    text_order = np.argsort(lanes.texts, kind="stable")
    lane_starts = lengths_to_offsets(lanes.lengths[text_order])[np.argsort(text_order)]
    steps = np.arange(lanes.lengths[0], dtype=np.int32)[:, None]
    step_order = (lane_starts.astype(np.int32) + steps)[lanes.active]
    for row, (word_runs, sizes, group_ids) in enumerate(
        word_contexts, len(symbol_contexts)
    ):
        symbol_values = lookup(concat_ranges(starts[row], word_runs.lengths))
        n_symbols = np.diff(
            lengths_to_offsets(word_runs.lengths)[lengths_to_offsets(sizes)]
        )
        gather_into(
            take_runs(symbol_values, n_symbols, group_ids), step_order, result[row]
        )
    return runs, result


def count_runs(lanes: Lanes, times: np.ndarray) -> tuple[Runs, np.ndarray]:
    """Return the runs of `context_cells` and their counts, weighting each text by `times`."""
    n_words, word_contexts = _word_contexts(lanes)
    histories, history_counts, lane_weights = [], [], times[lanes.texts]
    for weight in np.unique(lane_weights):
        unique = np.unique_counts(
            _build_histories(lanes.take(np.flatnonzero(lane_weights == weight)))
        )
        histories.append(unique.values)
        history_counts.append(weight * unique.counts)
    symbol_contexts, history_counts = _symbol_contexts(
        np.concatenate(histories)
    ), np.concatenate(history_counts)
    counts = [
        np.bincount(context.of_history, history_counts) for context in symbol_contexts
    ]
    for _, sizes, group_ids in word_contexts:
        counts.append(np.bincount(group_ids, times.repeat(n_words)).repeat(sizes))
    runs = Runs.joined(context.runs for context in symbol_contexts + word_contexts)
    return runs.summed(np.concatenate(counts))


class _SymbolContext(NamedTuple):
    """Single-symbol runs and the index of the run that ends each history."""

    runs: Runs
    of_history: np.ndarray


class _WordContext(NamedTuple):
    """Runs in groups of the given `sizes`, and the group index of each word in the texts."""

    runs: Runs
    sizes: np.ndarray
    of_word: np.ndarray


def _build_histories(lanes: Lanes) -> np.ndarray:
    """Pack each symbol and its longest symbol context into an integer, in step-major order."""
    active, pairs = lanes.active, lanes.symbols & 15
    pairs[1:] += N_SYMBOLS * pairs[:-1]
    histories = np.zeros(active.shape, np.uint32)
    for start in range(LEAD_IN % 2, LEAD_IN + 1, 2):
        histories <<= 8
        histories |= pairs[start : start + len(active)]
    return histories[active]


def _factorize_in_place(histories: np.ndarray) -> np.ndarray:
    """Return the distinct histories, overwriting each input value with its index among them."""
    uniques = np.unique_counts(histories).values
    contexts, context_ids = np.unique(uniques >> 4, return_inverse=True)
    row_offsets = np.empty(N_SYMBOLS**LEAD_IN, np.uint32)
    row_offsets[contexts] = N_SYMBOLS * np.arange(len(contexts))
    codes = np.empty(N_SYMBOLS * len(contexts), np.uint32)
    codes[N_SYMBOLS * context_ids + (uniques & 15)] = np.arange(len(uniques))
    for start in range(0, len(histories), BLOCK_SYMBOLS):
        block = histories[start : start + BLOCK_SYMBOLS]
        codes.take(
            row_offsets.take(block >> 4, mode="wrap") | block & 15,
            out=block,
            mode="wrap",
        )
    return uniques


def _symbol_contexts(histories: np.ndarray) -> list[_SymbolContext]:
    """Build the symbol context of each order from the suffixes of `histories`."""
    contexts = []
    for order in SYMBOL_ORDERS:
        run_ids, keys = pd.factorize(histories & N_SYMBOLS ** (order + 1) - 1)
        cells = mix64(keys >> 4 << 4 | order) << 4 | keys & 15
        contexts.append(_SymbolContext(Runs.single(cells), run_ids))
    return contexts


def _word_contexts(lanes: Lanes) -> tuple[np.ndarray, list[_WordContext]]:
    """Return each text's word count, including its end-of-text sentinel, and the word contexts."""
    text_order = np.argsort(lanes.texts, kind="stable")
    encoded = lanes.symbols[LEAD_IN:].T[text_order][lanes.active.T[text_order]]
    text_ends = np.cumsum(np.bincount(lanes.texts, lanes.lengths)).astype(np.int64)
    encoded[text_ends - 1] |= _ENDS_TEXT
    boundaries = np.append(0, np.flatnonzero(encoded >= _ENDS_WORD) + 1)
    encoded = np.pad(encoded, (0, RUN_SYMBOLS))
    hashes = hash_spans(encoded, boundaries[:-1], boundaries[1:])
    first_indices, word_ids = distinct(hashes)
    spans = encoded & 15, boundaries[first_indices], np.diff(boundaries)[first_indices]

    def build_context(
        context_hashes: np.ndarray, groups: tuple, cuts: tuple[int, ...]
    ) -> _WordContext:
        (unique_idx, group_ids), (word_runs, n_runs) = groups, _split_words_into_runs(
            *spans, cuts
        )
        sizes = n_runs[word_ids[unique_idx]]
        run_ids = concat_ranges(lengths_to_offsets(n_runs)[word_ids[unique_idx]], sizes)
        cells = word_runs.cells[run_ids]
        contexts = mix64(
            (cells >> 4)
            + mix64(context_hashes[unique_idx] + GOLDEN_RATIO_64).repeat(sizes)
        )
        return _WordContext(
            Runs(contexts << 4 | cells & 15, word_runs.tails[run_ids]), sizes, group_ids
        )

    # Rolling is safe: each text's first word follows a sentinel, and all sentinels are identical.
    previous_hashes = np.roll(hashes, 1)
    return np.diff(np.searchsorted(boundaries, text_ends), prepend=0), [
        build_context(np.zeros_like(hashes), (first_indices, word_ids), WORD_CUTS),
        build_context(
            previous_hashes,
            distinct(np.roll(word_ids, 1) * len(first_indices) + word_ids),
            PAIR_CUTS,
        ),
    ]


def _split_words_into_runs(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, cuts: tuple[int, ...]
) -> tuple[Runs, np.ndarray]:
    """Split words into runs keyed by word prefix. Return the runs and the run count per word."""
    cuts = np.append(
        cuts[:-1], np.arange(cuts[-1], lengths.max() + RUN_SYMBOLS, RUN_SYMBOLS)
    )
    n_runs = np.searchsorted(cuts, lengths)
    word_idx, run_idx = enumerate_runs(n_runs)
    sizes = (np.minimum(cuts[run_idx + 1], lengths[word_idx]) - cuts[run_idx]).astype(
        np.uint32
    )
    # Load eight symbols at once, then pack them into adjacent nibbles.
    windows = np.ndarray(len(symbols) - 7, ">u8", symbols, strides=(1,))
    packed = windows[starts[word_idx] + cuts[run_idx]].astype(np.uint64)
    for shift, mask in [
        (4, 0x00FF00FF00FF00FF),
        (8, 0x0000FFFF0000FFFF),
        (16, 0xFFFFFFFF),
    ]:
        packed |= packed >> shift
        packed &= mask
    packed = packed.astype(np.uint32) & np.uint32(0xFFFFFFFF) << 4 * (
        RUN_SYMBOLS - sizes
    )
    run_hashes = mix64(run_idx + 1 << 32 | packed)
    prefix_hashes = np.cumsum(run_hashes) - run_hashes
    prefix_hashes -= prefix_hashes[np.arange(len(word_idx)) - run_idx]
    return Runs(prefix_hashes << 4 | packed >> 28, packed << 4 | sizes - 1), n_runs


def _offsets_in_word(encoded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the within-word offset, in symbols, of each position in `places`."""
    word_starts = np.append(0, np.flatnonzero(encoded >= _ENDS_WORD) + 1)
    return places - word_starts[np.searchsorted(word_starts, places, "right") - 1]

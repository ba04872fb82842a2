"""A static range asymmetric numeral systems (rANS) coder (Duda, 2013), interleaved as in Giesen (2014).

A block's symbols are distributed round-robin across lanes. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words, so one vectorized step encodes a symbol in every lane. The final states form the block's checkpoint.
Given the checkpoint and the frequency table, a block can be decoded independently of other blocks.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loanlens.llm.ragged import lengths_to_offsets

WORD_BITS = 32
# Between steps, each state is in the range [STATE_LOWER_BOUND, 2 ** 64).
STATE_LOWER_BOUND = 1 << WORD_BITS
MIN_PRECISION = 20
# Each lane's state takes 8 bytes, roughly 1% overhead at this many tokens per lane.
SYMBOLS_PER_LANE = 512


class CorruptBlockError(ValueError):
    """Raised when a stored block does not decode to the data that was written."""


@dataclass(frozen=True)
class FrequencyTable:
    """Quantized symbol frequencies that sum to a power of two. Symbols with zero frequency cannot be encoded."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Assign one slot to each observed symbol, and allocate the rest in proportion to the counts."""
        counts = counts if counts.any() else np.ones(1, np.int64)
        is_present = counts > 0
        remaining_slots = (
            1 << max(MIN_PRECISION, int(is_present.sum()).bit_length() + 2)
        ) - int(is_present.sum())
        frequencies = is_present + (counts / counts.sum() * remaining_slots).astype(
            np.int64
        )
        frequencies[np.argmax(counts)] += (
            remaining_slots + is_present.sum() - frequencies.sum()
        )
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def precision(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return lengths_to_offsets(self.frequencies).astype(np.uint64)

    @cached_property
    def _slot_symbols(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block into a checkpoint and a word stream. Symbols are encoded in reverse so they decode in order."""
        n_lanes = len(symbols) // SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, STATE_LOWER_BOUND, "<u8")
        words = []
        for start in reversed(range(0, len(symbols), n_lanes)):
            step_symbols = symbols[start : start + n_lanes].astype(np.int64)
            state = states[: len(step_symbols)]
            frequency = self.frequencies[step_symbols]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(state >> (64 - self.precision) >= frequency)
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self.precision)
                + remainder
                + self._first_slots[step_symbols]
            )
        return states.tobytes(), b"".join(reversed(words))

    def decode(self, checkpoint: bytes, stream: bytes, count: int) -> np.ndarray:
        """Decode ``count`` symbols. Every lane must end in the encoder's initial state, with the stream fully consumed."""
        states = np.frombuffer(checkpoint, "<u8").copy()
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        symbols, words_read = np.empty(count, "<u4"), 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slots = state & ((1 << self.precision) - 1)
            step_symbols = self._slot_symbols[slots.view(np.int64)].astype(np.int64)
            symbols[start : start + len(step_symbols)] = step_symbols
            state[:] = (
                self.frequencies[step_symbols] * (state >> self.precision)
                + slots
                - self._first_slots[step_symbols]
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            if words_read + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the word stream ends early")
            state[renorm_lanes] = (
                state[renorm_lanes] << WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or np.any(states != STATE_LOWER_BOUND):
            raise CorruptBlockError("the word stream does not match its checkpoint")
        return symbols

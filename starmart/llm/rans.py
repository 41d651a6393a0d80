"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` of a message is assigned to lane ``i mod num_lanes``. Each lane has its own 64-bit state
and all lanes share one stream of 32-bit words, so each step is vectorized across lanes.
"""

import zlib
from functools import cached_property

import numpy as np

MAX_SYMBOLS = 1 << 22
_STATE_LOWER_BOUND = 1 << 31
_STATE, _WORD = np.dtype("<u8"), np.dtype("<u4")
# Each lane adds eight bytes of overhead, so short messages use fewer lanes.
_MAX_LANES, _MIN_SYMBOLS_PER_LANE = 2048, 256
# Frequencies sum to at least 32 per distinct symbol, which limits the cost of rounding up rare symbols.
_EXTRA_PRECISION_BITS = 5


def _lane_count(length: int) -> int:
    return min(length // _MIN_SYMBOLS_PER_LANE + 1, _MAX_LANES)


class FrequencyTable:
    """An rANS encoder and decoder defined by frequencies that are indexed by symbol and sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._precision = int(self._frequencies.sum()).bit_length() - 1

    @classmethod
    def of(cls, symbols: np.ndarray) -> "FrequencyTable":
        """Build a frequency table from ``symbols``, all of which must be below ``MAX_SYMBOLS``."""
        if symbols.max(initial=0) >= MAX_SYMBOLS:
            raise ValueError(f"Symbols must be below {MAX_SYMBOLS}.")
        counts = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
        np.add.at(counts, symbols, 1)
        num_distinct = int(np.count_nonzero(counts))
        total = 1 << (num_distinct.bit_length() + _EXTRA_PRECISION_BITS)
        frequencies = counts * (total - num_distinct) // max(len(symbols), 1) + (
            counts > 0
        )
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table produced by ``to_bytes``."""
        return cls(np.frombuffer(zlib.decompress(data), _WORD))

    def to_bytes(self) -> bytes:
        """Serialize the frequencies as zlib-compressed 32-bit integers."""
        return zlib.compress(self._frequencies.astype(_WORD).tobytes())

    @cached_property
    def _symbol_by_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._frequencies), dtype=_WORD),
            self._frequencies.astype(np.int64),
        )

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode ``symbols`` as the final state of each lane, followed by the words in decoding order."""
        num_lanes = _lane_count(len(symbols))
        states = np.full(num_lanes, _STATE_LOWER_BOUND, _STATE)
        words = []
        frequencies = self._frequencies.take(symbols)
        starts = self._starts.take(symbols)
        if not frequencies.all():
            raise ValueError("A symbol is not in the frequency table.")
        for offset in reversed(range(0, len(symbols), num_lanes)):
            frequency = frequencies[offset : offset + num_lanes]
            state = states[: len(frequency)]
            overflow_lanes = np.flatnonzero(
                state >= frequency << (63 - self._precision)
            )
            words.append(state[overflow_lanes].astype(_WORD).tobytes())
            state[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._precision)
                + remainder
                + starts[offset : offset + num_lanes]
            )
        return states.tobytes() + b"".join(reversed(words))

    def decode(self, encoded: bytes, length: int) -> np.ndarray:
        """Decode ``length`` symbols. Raise ``ValueError`` if words remain or a lane does not return to its initial state."""
        num_lanes = _lane_count(length)
        states = np.frombuffer(encoded, _STATE, num_lanes).copy()
        words = np.frombuffer(encoded, _WORD, offset=states.nbytes)
        words_read = 0
        symbols = np.empty(length, _WORD)
        for offset in range(0, length, num_lanes):
            state = states[: length - offset]
            slot = state & ((1 << self._precision) - 1)
            symbols[offset : offset + num_lanes] = decoded = self._symbol_by_slot.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequencies.take(decoded) * (state >> self._precision)
                + slot
                - self._starts.take(decoded)
            )
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow_lanes] = (
                state[underflow_lanes] << 32
                | words[words_read : words_read + len(underflow_lanes)]
            )
            words_read += len(underflow_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("The code does not belong to this frequency table.")
        return symbols

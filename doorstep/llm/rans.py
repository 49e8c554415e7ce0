"""Static rANS entropy coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i belongs to lane i mod n. All lanes advance in one vectorized NumPy operation and share a
single stream of 32-bit words. Each lane's state is always in [2^32, 2^64).
"""

from __future__ import annotations

import zlib

import numpy as np

_MIN_STATE = np.uint64(1 << 32)
# Amortize each lane's 8 bytes of state over many symbols.
_SYMBOLS_PER_LANE = 512


class CorruptDataError(ValueError):
    """Raised when stored data fails its checksum or cannot be decoded."""


class FrequencyTable:
    """Frequencies of the symbols 0, 1, ..., which must sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._bits = int(self._frequencies.sum()).bit_length() - 1
        self._symbols = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)
        self.checksum = zlib.crc32(frequencies.astype("<u4"))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the final lane states and word stream that ``decode`` needs."""
        frequencies = self._frequencies.take(symbols)
        starts = self._starts.take(symbols)
        if not frequencies.all():
            raise ValueError("a symbol has no frequency")
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _MIN_STATE)
        words = [np.zeros(0, "<u4")]
        for offset in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[offset : offset + n_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (64 - self._bits) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits) + remainder + starts[offset : offset + n_lanes]
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Invert ``encode``. Every lane must end in its initial state, with all words consumed."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, "<u4")
        consumed = 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & ((1 << self._bits) - 1)
            symbol = symbols[offset : offset + len(state)] = self._symbols.take(
                slot.view(np.int64)
            )
            state >>= self._bits
            state *= self._frequencies.take(symbol)
            state += slot - self._starts.take(symbol)
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            if consumed + len(renorm_lanes) > len(words):
                raise CorruptDataError("the coded words end early")
            state[renorm_lanes] = (state[renorm_lanes] << 32) | words[
                consumed : consumed + len(renorm_lanes)
            ]
            consumed += len(renorm_lanes)
        if consumed < len(words) or (states != _MIN_STATE).any():
            raise CorruptDataError("decoding does not end where encoding began")
        return symbols


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies averaging 16 to 32. Observed symbols get at least 1."""
    n_slots = 1 << (len(counts).bit_length() + 4)
    is_observed = counts > 0
    probabilities = counts / max(counts.sum(), 1)
    frequencies = is_observed + np.floor(
        probabilities * (n_slots - is_observed.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += n_slots - frequencies.sum()
    return frequencies

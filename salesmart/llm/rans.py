"""Range asymmetric numeral systems for arrays of token ids, vectorised over lanes.

One static frequency table serves all blocks of a file. In a block, lane k codes the tokens k,
k + lanes, k + 2 lanes ...; the lanes advance together and share one stream of 32-bit words, so
a step costs a few array operations whatever the number of lanes.
"""

from __future__ import annotations

import numpy as np

PRECISION = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SHIFT = np.uint64(PRECISION)
_MASK = np.uint64((1 << PRECISION) - 1)


def scale(counts: np.ndarray) -> np.ndarray:
    """Counts of the symbols that occur (all above 0) as whole shares of 2**PRECISION."""
    size = 1 << PRECISION
    shares = np.maximum(1, counts.astype(np.float64) * (size - len(counts)) / counts.sum()).astype(np.int64)
    shares[np.argmax(shares)] += size - shares.sum()
    return shares


class Table:
    """Symbols (sorted token ids) with their shares."""

    def __init__(self, symbols: np.ndarray, shares: np.ndarray):
        self.symbols = symbols.astype("<u4")
        self.shares = shares.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.shares)[:-1]]).astype(np.uint64)

    @classmethod
    def of(cls, tokens: np.ndarray) -> Table:
        counts = np.bincount(tokens)
        symbols = np.flatnonzero(counts)
        return cls(symbols, scale(counts[symbols]))

    def encode(self, tokens: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Final states (one a lane) and the stream of words, in the order a decoder reads them."""
        position = np.zeros(int(self.symbols[-1]) + 1, dtype=np.int64)
        position[self.symbols] = np.arange(len(self.symbols))
        symbols = position[tokens]
        states, words = np.full(lanes, _LOW, dtype=np.uint64), []
        for at in range((len(tokens) - 1) // lanes * lanes, -1, -lanes):
            now = symbols[at : at + lanes]
            x, share = states[: len(now)], self.shares[now]
            full = x >= share << np.uint64(63 - PRECISION)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> _WORD, x)
            quotient = x // share
            states[: len(now)] = (quotient << _SHIFT) + (x - quotient * share) + self.starts[now]
        return states, np.concatenate(words[::-1])

    def decode(self, count: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        by_slot = np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.shares.astype(np.int64))
        states, lanes, read = states.astype(np.uint64), len(states), 0
        out = np.empty(count, dtype=np.int32)
        for at in range(0, count, lanes):
            x = states[: min(lanes, count - at)]
            slot = x & _MASK
            now = by_slot[slot]
            out[at : at + lanes] = now
            x = self.shares[now] * (x >> _SHIFT) + slot - self.starts[now]
            low = np.flatnonzero(x < _LOW)
            x[low] = x[low] << _WORD | words[read : read + len(low)].astype(np.uint64)
            read += len(low)
            states[: len(x)] = x
        return self.symbols[out]

"""Elias-Fano code of ascending numbers: about 2 + log2(range / count) bits for each, with select.

The low bits of each number are stored as they are. The high bits are a bit string in
which the i-th one stands at position ``high + i``, so that the i-th number is found by
finding the i-th one. Every ``STEP``-th one's position is kept to start the search from.
"""

from __future__ import annotations

import struct

import numpy as np

STEP = 1024
HEAD = struct.Struct("<QQB")  # count, offset of all numbers, low bits


def encode(numbers: np.ndarray) -> bytes:
    """The code of ascending integers of up to 63 bits."""
    numbers = np.asarray(numbers, np.int64)
    if not len(numbers):
        return HEAD.pack(0, 0, 0)
    base = int(numbers[0])
    rest = (numbers - base).astype(np.uint64)
    low_bits = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1)
    ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(rest))
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    low = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    starts = ones[::STEP].astype("<u4")
    head = HEAD.pack(len(rest), base % 2**64, low_bits)
    return head + starts.tobytes() + np.packbits(low.astype(np.uint8).ravel()).tobytes() + np.packbits(high).tobytes()


class EliasFano:
    """Reads numbers back from their code without decoding those before them."""

    def __init__(self, code: bytes) -> None:
        self.count, base, self.low_bits = HEAD.unpack_from(code)
        self.base = base - 2**64 if base >= 2**63 else base
        blocks = -(-self.count // STEP)
        self.starts = np.frombuffer(code, "<u4", blocks, HEAD.size)
        at = HEAD.size + 4 * blocks
        size = -(-self.count * self.low_bits // 8)
        self.low = np.frombuffer(code, np.uint8, size, at)
        self.high = np.frombuffer(code, np.uint8, -1, at + size) if self.count else self.low

    def __len__(self) -> int:
        return self.count

    def select(self, first: int, last: int) -> np.ndarray:
        """The numbers from index ``first`` up to, without, ``last``."""
        last = min(last, self.count)
        if first >= last:
            return np.zeros(0, np.int64)
        block, after = first // STEP, (last - 1) // STEP + 1
        begin = int(self.starts[block])
        end = int(self.starts[after]) if after < len(self.starts) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin // 8 : -(-end // 8)])
        ones = np.flatnonzero(bits[begin % 8 :])[first - block * STEP : last - block * STEP] + begin
        values = (ones - np.arange(first, last)) << self.low_bits
        if self.low_bits:
            begin, end = first * self.low_bits, last * self.low_bits
            low = np.unpackbits(self.low[begin // 8 : -(-end // 8)])[begin % 8 :][: end - begin]
            values += low.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return values + self.base

"""A wavelet matrix over token ids: one bit-plane per id bit, with rank support.

Level by level, from the highest id bit down, the ids are split stably by that
bit, zeros first, and the bits are kept as a packed plane.  The planes hold the
ids in as many bits as the vocabulary needs and still answer:

* `access(i)`: the id at a position,
* `rank(token, i)`: how often a token occurs before a position,
* `select(token, k)`: where its k-th occurrence is,
* `decode()`: all ids, in order.

Byte layout (little endian): magic `WVM1`, bits per id (u32), number of ids
(u64), zeros per level (u64 each), then per level the plane (bits packed from
the lowest, padded to whole 64-byte blocks) and the number of ones before each
block (u32 each).
"""

from __future__ import annotations

import numpy as np

MAGIC = b"WVM1"
BLOCK_BITS = 512


def build(ids: np.ndarray, bits: int) -> bytes:
    """The wavelet matrix of `ids` (each under 2**bits), as bytes."""
    rest = np.asarray(ids).astype(np.uint16 if bits <= 16 else np.uint32)
    if len(rest) and int(rest.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    zeros, parts = [], []
    for shift in range(bits - 1, -1, -1):
        ones = (rest >> shift & 1).astype(bool)
        packed = np.packbits(ones, bitorder="little")
        plane = np.zeros(-(-len(rest) // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
        plane[: len(packed)] = packed
        per_block = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.uint32)
        parts += [plane.tobytes(), (np.cumsum(per_block, dtype=np.uint32) - per_block).tobytes()]
        low = rest[~ones]
        zeros.append(len(low))
        rest = np.concatenate([low, rest[ones]])
    head = MAGIC + np.uint32(bits).tobytes() + np.uint64(len(rest)).tobytes()
    return head + np.array(zeros, np.uint64).tobytes() + b"".join(parts)


class WaveletMatrix:
    """Reads the bytes written by `build`."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        self.bits = int(np.frombuffer(data, np.uint32, 1, 4)[0])
        self.n = int(np.frombuffer(data, np.uint64, 1, 8)[0])
        self.zeros = [int(z) for z in np.frombuffer(data, np.uint64, self.bits, 16)]
        blocks, at = -(-self.n // BLOCK_BITS), 16 + 8 * self.bits
        self.planes, self.before = [], []
        for _ in range(self.bits):
            self.planes.append(np.frombuffer(data, np.uint8, blocks * BLOCK_BITS // 8, at))
            at += blocks * BLOCK_BITS // 8
            self.before.append(np.frombuffer(data, np.uint32, blocks, at))
            at += 4 * blocks

    def __len__(self) -> int:
        return self.n

    def _ones(self, level: int, i: int) -> int:
        """Ones of a level before position i."""
        block = i // BLOCK_BITS
        if block == len(self.before[level]):
            return self.n - self.zeros[level]
        start = block * BLOCK_BITS // 8
        tail = np.unpackbits(self.planes[level][start: start + BLOCK_BITS // 8], bitorder="little")
        return int(self.before[level][block]) + int(tail[: i % BLOCK_BITS].sum())

    def access(self, i: int) -> int:
        token = 0
        for level in range(self.bits):
            bit = int(self.planes[level][i // 8]) >> (i % 8) & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _descend(self, token: int, i: int) -> tuple[int, int]:
        """Where occurrences of a token begin on the last level, and where those before i end."""
        start, end = 0, i
        for level in range(self.bits):
            s, e = self._ones(level, start), self._ones(level, end)
            one = token >> (self.bits - 1 - level) & 1
            start, end = (self.zeros[level] + s, self.zeros[level] + e) if one else (start - s, end - e)
        return start, end

    def rank(self, token: int, i: int) -> int:
        """Occurrences of a token among the first i ids."""
        start, end = self._descend(token, i)
        return end - start

    def count(self, token: int) -> int:
        return self.rank(token, self.n)

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0); -1 if there are fewer."""
        if not 0 <= k < self.count(token):
            return -1
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > k else (middle + 1, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for level in range(self.bits - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[: self.zeros[level]]
            above[ones] = ids[self.zeros[level]:] | ids.dtype.type(1 << (self.bits - 1 - level))
            ids = above
        return ids

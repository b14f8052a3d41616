"""Content-defined chunks: text cut where a rolling hash of the last characters says so.

A cut depends on the 32 characters before it only, so an insertion moves the
cuts near it and leaves the others where they were. Cuts are normalised: below
the usual size a rarer hash is asked for, above it a commoner one, which keeps
the sizes close together.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import xxhash

SMALLEST, USUAL, LARGEST = 16, 48, 192
#: One chance in so many (powers of two) for a cut below and above the usual size.
RARE_BITS, COMMON_BITS = 7, 4

GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)


def gear_hash(points: np.ndarray, window: int = 32) -> np.ndarray:
    """Rolling hash at every code point: the gear value of each of the last ones, shifted by its age.

    ``window``, how many count, is a power of two, 32 at most.
    """
    h, shift = GEAR[(points ^ (points >> 8)) & 255], 1
    while shift < window:
        older = h[:-shift] << np.uint32(shift)
        h = h.copy()
        h[shift:] += older
        shift *= 2
    return h


def nearby_ends(text: str, radius: int, window: int = 8) -> list[int]:
    """Ends of chunks that close where the hash is the lowest within ``radius`` code points, and at the text's end.

    Such a cut depends on ``window + radius`` code points before it and ``radius``
    after it only, so texts that share a passage share the cuts inside it, without
    the need to fall into step first.
    """
    n = len(text)
    if not n:
        return []
    low = h = gear_hash(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), window)
    low = np.concatenate([np.full(radius, 0xFFFFFFFF, dtype=np.uint32), low, np.full(radius, 0xFFFFFFFF, dtype=np.uint32)])
    width, size = 2 * radius + 1, 1
    while size < width:
        step = min(size, width - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    ends = (np.flatnonzero(h == low) + 1).tolist()
    return ends if ends[-1] == n else [*ends, n]


def chunk_ends(text: str) -> list[int]:
    """End of every chunk of the text, in code points."""
    n = len(text)
    if n <= SMALLEST:
        return [n] if n else []
    h = gear_hash(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32))
    common = np.flatnonzero(h < 1 << (32 - COMMON_BITS))
    rare = (common[h[common] < 1 << (32 - RARE_BITS)] + 1).tolist()
    common = (common + 1).tolist()
    ends, start = [], 0
    while n - start > SMALLEST:
        i = bisect_left(rare, start + SMALLEST)
        end = rare[i] if i < len(rare) else n
        if end > start + USUAL:
            i = bisect_left(common, start + USUAL)
            end = min(common[i] if i < len(common) else n, start + LARGEST, n)
        ends.append(end)
        start = end
    if start < n:
        ends.append(n)
    return ends


def digests(text: str, ends: list[int]) -> list[int]:
    """A 64-bit digest of each chunk."""
    digest = xxhash.xxh3_64_intdigest
    return [digest(text[a:b].encode()) for a, b in zip([0, *ends[:-1]], ends, strict=False)]

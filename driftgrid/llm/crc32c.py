"""CRC-32C (Castagnoli) checksums of many byte strings at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: The Castagnoli polynomial, lowest bit first.
POLYNOMIAL = np.uint32(0x82F63B78)
#: Units of two bytes that are read one after the other; blocks of so many are read side by side.
BLOCK = 128
FULL = np.uint32(0xFFFFFFFF)

#: What a linear step makes of a state, by the state's lower and upper half.
Step = tuple[np.ndarray, np.ndarray]


def _apply(step: Step, state: np.ndarray) -> np.ndarray:
    return step[0][state & np.uint32(0xFFFF)] ^ step[1][state >> np.uint32(16)]


@lru_cache(maxsize=64)
def _zeros(doublings: int) -> Step:
    """The step over two to the power of ``doublings`` units of zeros."""
    if doublings:
        half = _zeros(doublings - 1)
        return _apply(half, half[0]), _apply(half, half[1])
    state = np.arange(1 << 16, dtype=np.uint32)
    state = np.concatenate([state, state << np.uint32(16)])
    for _ in range(16):
        state = (state >> np.uint32(1)) ^ (POLYNOMIAL * (state & np.uint32(1)))
    return state[: 1 << 16], state[1 << 16 :]


def _moved(state: np.ndarray, units: np.ndarray, block: int = 1) -> np.ndarray:
    """Each state after so many times ``block`` units of zeros."""
    for bit in range(int(units.max()).bit_length()):
        at = np.flatnonzero(units >> bit & 1)
        state[at] = _apply(_zeros(bit + block.bit_length() - 1), state[at])
    return state


def checksums(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksum of each run of ``lengths`` little-endian 16-bit units (one at least) in ``units``.

    Zeros before a text do not change a checksum that starts at zero. So every
    run is filled up in front to whole blocks, all blocks are read side by side,
    and each is then moved over the blocks that follow it in its run. What the
    usual start adds depends on the length only.
    """
    if not len(lengths):
        return np.empty(0, dtype=np.uint32)
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(blocks)
    filled = np.zeros(int(ends[-1]) * BLOCK, dtype=np.uint16)
    filled[np.arange(len(units)) + np.repeat(ends * BLOCK - np.cumsum(lengths), lengths)] = units
    state, unit = np.zeros(int(ends[-1]), dtype=np.uint32), _zeros(0)[0]
    for column in np.ascontiguousarray(filled.reshape(-1, BLOCK).T):
        state = unit[(state ^ column) & np.uint32(0xFFFF)] ^ (state >> np.uint32(16))
    state = _moved(state, np.repeat(ends, blocks) - 1 - np.arange(len(state)), BLOCK)
    return np.bitwise_xor.reduceat(state, ends - blocks) ^ _moved(np.full(len(lengths), FULL), lengths) ^ FULL

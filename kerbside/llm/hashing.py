"""Vectorized XXH64 over many short ranges of a buffer, much faster than one call per range."""

import numpy as np
from xxhash import xxh64_intdigest

# Use the same seed as Spark's xxhash64, so that hashes match those computed in SQL.
SEED = 42

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5

_STRIPE_BYTES = 32
# Ranges of at least this many bytes are faster to hash individually.
_LONG_RANGE_THRESHOLD = 256
_RANGES_PER_BLOCK = 1 << 14


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of ``data[start:end]`` for each start and end."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    is_long = ends - starts >= _LONG_RANGE_THRESHOLD
    short_ends = np.where(is_long, starts, ends)
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _RANGES_PER_BLOCK):
        block = slice(offset, offset + _RANGES_PER_BLOCK)
        hashes[block] = _hash_block(uint64_view, starts[block], short_ends[block])
    for i in np.flatnonzero(is_long):
        hashes[i] = xxh64_intdigest(data[starts[i] : ends[i]], SEED)
    return hashes


def _hash_block(
    uint64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    stripe_counts, tail_lengths = np.divmod(ends - starts, _STRIPE_BYTES)
    state = np.full(len(starts), SEED + _P5, np.uint64)
    with_stripes = np.flatnonzero(stripe_counts)
    state[with_stripes] = _process_stripes(
        uint64_view, starts[with_stripes], stripe_counts[with_stripes]
    )
    state += (ends - starts).astype(np.uint64)

    tail_starts = ends - tail_lengths
    for offset in (0, 8, 16):
        active = np.flatnonzero(tail_lengths >= offset + 8)
        lane = _mix(0, uint64_view[tail_starts[active] + offset])
        state[active] = _rotate_left(state[active] ^ lane, 27) * _P1 + _P4
    active = np.flatnonzero(tail_lengths & 4)
    lane = uint64_view[ends[active] - (tail_lengths[active] & 7)] & 0xFFFFFFFF
    state[active] = _rotate_left(state[active] ^ lane * _P1, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        active = np.flatnonzero(tail_lengths & 3 >= remaining)
        lane = uint64_view[ends[active] - remaining] & 0xFF
        state[active] = _rotate_left(state[active] ^ lane * _P5, 11) * _P1

    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _process_stripes(
    uint64_view: np.ndarray, starts: np.ndarray, stripe_counts: np.ndarray
) -> np.ndarray:
    initial = [[(SEED + offset) % 2**64] for offset in (_P1 + _P2, _P2, 0, -_P1)]
    lanes = np.repeat(np.array(initial, np.uint64), len(starts), axis=1)
    for stripe in range(stripe_counts.max(initial=0)):
        active = np.flatnonzero(stripe_counts > stripe)
        for i, lane in enumerate(lanes):
            lane[active] = _mix(
                lane[active],
                uint64_view[starts[active] + stripe * _STRIPE_BYTES + i * 8],
            )
    state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
    for lane in lanes:
        state = (state ^ _mix(0, lane)) * _P1 + _P4
    return state


def _mix(state: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits

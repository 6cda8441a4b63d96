"""A keyed permutation of an arbitrary integer range, computed independently for each value.

A Feistel network permutes a domain rounded up to the next power of four, and cycle walking maps
out-of-range results back into range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
2002). It is suitable for shuffling, but is not intended for cryptographic use.
"""

import hashlib

import numpy as np

_ROUNDS = 8


def permute(values: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``values`` through the permutation of ``range(size)`` determined by ``key``."""
    half_bits = ((size - 1).bit_length() + 1) // 2
    subkeys = np.frombuffer(hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8")
    permuted = values.astype(np.uint64)
    if (permuted >= size).any():
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    pending = np.arange(len(permuted))
    while len(pending):
        permuted[pending] = _apply_feistel_network(
            permuted[pending], half_bits, subkeys
        )
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def _apply_feistel_network(
    values: np.ndarray, half_bits: int, subkeys: np.ndarray
) -> np.ndarray:
    half_mask = (1 << half_bits) - 1
    left = values >> half_bits
    right = values & half_mask
    for subkey in subkeys:
        left, right = right, left ^ (_splitmix64(right + subkey) & half_mask)
    return left << half_bits | right


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31

"""Exact matching of integer blocks in windows, using sums of squared differences and number-theoretic transforms.

Residues are stored as doubles so that each transform stage is one matrix multiplication. Their magnitude is at most
half the prime, and a stage sums at most 32 products, so every value is an integer below 2^53 and is never rounded.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np

# Primes below 2^25 of the form k * 2^20 + 1, which have the roots of unity for transforms of up to 2^20 points.
PRIMES = (7_340_033, 13_631_489, 23_068_673, 26_214_401)
LONGEST_BLOCK = 1 << 19
_RADIX = 32
# Number of values transformed per chunk, chosen to fit in the CPU cache.
_CHUNK_VALUES = 1 << 13


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of whether each block matches its window at each offset below the block length.

    The block length must be a power of two, and windows must be twice as long. A sum that is zero modulo one prime
    is rechecked with further primes until their product exceeds the maximum possible sum, which proves it is zero.
    """
    matches = np.ones(blocks.shape, bool)
    length = blocks.shape[1]
    if not len(blocks):
        return matches
    value_range = int(max(blocks.max(), windows.max())) - int(
        min(blocks.min(), windows.min())
    )
    candidate_rows = np.arange(len(blocks))
    modulus = 1
    chunk_size = max(1, _CHUNK_VALUES // length)
    for prime in PRIMES:
        for start in range(0, len(candidate_rows), chunk_size):
            rows = candidate_rows[start : start + chunk_size]
            matches[rows] &= (
                sum_squared_differences(blocks[rows], windows[rows], prime) == 0
            )
        modulus *= prime
        if modulus > length * value_range**2:
            return matches
        candidate_rows = candidate_rows[matches[candidate_rows].any(axis=1)]
    raise OverflowError(
        f"values {value_range} apart are too large for blocks of {length}"
    )


def sum_squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return the sum over i of (block[i] - window[offset + i])^2, times the window length, modulo ``prime``."""
    block_length = blocks.shape[1]
    window_length = windows.shape[1]
    blocks = _reduce_mod(blocks.astype(float), prime)
    windows = _reduce_mod(windows.astype(float), prime)
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:, :block_length] = blocks[:, ::-1]
    spectra = _reduce_mod(
        transform(reversed_blocks, prime) * transform(windows, prime), prime
    )
    # A second forward transform acts as the inverse, except that the output is reversed and scaled by its length.
    correlations = np.roll(transform(spectra, prime), -2, axis=1)[
        :, block_length - 1 :: -1
    ]

    prefix_sums = np.zeros_like(windows)
    np.cumsum(
        _reduce_mod(windows * windows, prime)[:, :-1], axis=1, out=prefix_sums[:, 1:]
    )
    energy = (
        prefix_sums[:, block_length:]
        - prefix_sums[:, :block_length]
        + _reduce_mod(blocks * blocks, prime).sum(axis=1, keepdims=True)
    )
    return _reduce_mod(
        _reduce_mod(energy, prime) * window_length - 2 * correlations, prime
    )


def transform(rows: np.ndarray, prime: int) -> np.ndarray:
    """Compute the number-theoretic transform of each row of residues with the recursive Cooley-Tukey algorithm."""
    height, size = rows.shape
    if size <= _RADIX:
        return _reduce_mod(rows @ _root_powers(prime, size, size, size), prime)
    radix = min(_RADIX, 1 << (size.bit_length() - 1) // 2)
    stage = _reduce_mod(
        _root_powers(prime, radix, radix, radix) @ rows.reshape(height, radix, -1),
        prime,
    )
    stage *= _root_powers(prime, size, radix, size // radix)
    subtransforms = transform(
        _reduce_mod(stage, prime).reshape(height * radix, -1), prime
    )
    return (
        subtransforms.reshape(height, radix, -1)
        .transpose(0, 2, 1)
        .reshape(height, size)
    )


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Subtract the nearest multiple of ``prime`` from each value, in place."""
    multiples = values * (1 / prime)
    np.rint(multiples, out=multiples)
    multiples *= prime
    values -= multiples
    return values


@lru_cache(maxsize=64)
def _root_powers(prime: int, order: int, height: int, width: int) -> np.ndarray:
    """Return the matrix of twiddle factors w^(row * column), where w is a root of unity of the given order."""
    non_residue = next(base for base in count(2) if pow(base, prime // 2, prime) != 1)
    root = pow(non_residue, (prime - 1) // order, prime)
    powers = np.ones(1, np.int64)
    while len(powers) < order:
        powers = np.concatenate(
            [powers, powers * pow(root, len(powers), prime) % prime]
        )
    return _reduce_mod(
        powers[np.outer(np.arange(height), np.arange(width)) % order].astype(float),
        prime,
    )

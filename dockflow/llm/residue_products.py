"""Exact integer matrix products from fast single-precision ones, by a residue number system."""

from __future__ import annotations

import math

import numpy as np

#: Terms summed in single precision.  Residues are at most 511, and 64 * 511 * 511 < 2 ** 24, so sums are exact.
TERMS = 64
#: The primes below 1024, largest first.
PRIMES = [n for n in range(1023, 2, -1) if all(n % k for k in range(2, math.isqrt(n) + 1))]


def primes_for(bound: int) -> list[int]:
    """Primes whose product tells all integers from -``bound`` to ``bound`` apart; it stays within 64 bits."""
    product, chosen = 1, []
    while product <= 2 * bound:
        chosen.append(PRIMES[len(chosen)])
        product *= chosen[-1]
    if product >= 1 << 62:
        raise ValueError(f"products up to {bound} are too large for 64 bits")
    return chosen


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -prime/2 to prime/2."""
    return (values + prime // 2) % prime - prime // 2


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact and signed.

    For each prime the residues are multiplied in float32; the Chinese remainder
    theorem puts the products together.
    """
    bound = left.shape[1] * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    result, product = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes_for(bound):
        a, b = (_centred(x, prime).astype(np.float32) for x in (left, right))
        residue = np.zeros_like(result)
        for k in range(0, left.shape[1], TERMS):
            residue += (a[:, k : k + TERMS] @ b[:, k : k + TERMS].T).astype(np.int64)
        # Raise the result by the multiple of the earlier primes' product that gives this residue too.
        residue -= result
        residue %= prime
        residue *= pow(product, -1, prime)
        residue %= prime
        residue *= product
        result += residue
        product *= prime
    result[result > product // 2] -= product
    return result

"""Sparse hashed n-gram features for linear text models."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_UNITS_AT_ONCE = 2**18


class SparseVector(NamedTuple):
    """A sparse vector stored as distinct nonzero ``buckets`` and their ``values``."""

    buckets: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> float:
        """Return the dot product with a dense weight vector indexed by bucket."""
        return float((self.values * weights[self.buckets]).sum())


def _ngram_hashes(tokens: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of all n-grams of ``tokens``, for each n from 1 to ``max_order``."""
    hashes = np.zeros(len(tokens) + 1, np.uint32)
    for offset in range(max_order):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + tokens[offset:]
        ) * _HASH_MULTIPLIER
        yield hashes


def _bucket_counts(
    tokens: np.ndarray, max_order: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets and counts for the n-grams starting in the first ``_UNITS_AT_ONCE`` tokens."""
    hashes_by_order = _ngram_hashes(tokens[: _UNITS_AT_ONCE + max_order], max_order)
    hashes = np.concatenate(
        [order_hashes[:_UNITS_AT_ONCE] for order_hashes in hashes_by_order]
    )
    return np.unique(hashes >> (32 - hash_bits), return_counts=True)


def hashed_ngrams(tokens: np.ndarray, max_order: int, hash_bits: int) -> SparseVector:
    """Hash n-grams up to ``max_order`` into a vector of square-rooted relative frequencies.

    The vector has unit L2 norm, so long and short texts are scored on the same scale.
    """
    buckets, counts = _bucket_counts(tokens, max_order, hash_bits)
    for start in range(_UNITS_AT_ONCE, len(tokens), _UNITS_AT_ONCE):
        chunk_buckets, chunk_counts = _bucket_counts(
            tokens[start:], max_order, hash_bits
        )
        totals = np.bincount(
            np.append(buckets, chunk_buckets), np.append(counts, chunk_counts)
        )
        buckets = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return SparseVector(buckets.astype(np.intp), np.sqrt(counts / counts.sum()))

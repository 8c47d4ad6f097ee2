"""Hashes of word shingles, shared by the operators that compare documents by them."""

from __future__ import annotations

import numpy as np
import xxhash


def word_ends(words: list[bytes]) -> np.ndarray:
    """Where each word ends when the words are joined by one space."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.cumsum(lengths + 1) - 1


def shingle_digests(words: list[bytes], length: int) -> bytes:
    """The XXH64 digests, seed 42, of all runs of ``length`` words, one after the other.

    Fewer words than that, but not none, are one shingle.
    """
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    if len(words) <= length:
        return digest(joined, 42) if words else b""
    ends = word_ends(words)
    starts = np.r_[0, ends[:-1] + 1]
    return b"".join([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[length - 1:].tolist())])

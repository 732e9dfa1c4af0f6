"""Words and word-window fingerprints of a text, on UTF-8 bytes.

Working on bytes makes two rules exact and quick: ``bytes.split()`` splits at
the six ASCII white-space characters only, and ``bytes.lower()`` changes A-Z
only. Fingerprints are 64-bit, so distinct windows share one with a
probability of about 2**-64 a pair.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

#: ASCII letters in lower case, digits and all non-ASCII bytes stay; the rest becomes a space.
ALNUM = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that each bit depends on all."""
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of each run of ``size`` consecutive words, by its start; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i : i + n]
    return mix(total)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct fingerprints of the word n-grams; a shorter text is one n-gram, an empty one has none."""
    hashes = word_hashes((text or b"").lower().split())
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes

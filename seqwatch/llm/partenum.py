"""PartEnum signatures for exact set-similarity joins.

Two sets with Jaccard similarity of at least ``percent`` % differ in at most
``(1 - s) / (1 + s) * (|a| + |b|)`` elements. Sets are dealt into size bands
so that similar ones lie in the same band or in neighbours. Within a band the
element domain is hashed into groups of parts; each signature is what a set
holds in all parts of a group but one. A difference spoils at most one group
for good only when a second one falls into the same group, so similar sets
share the signatures of the groups with fewer than two differing parts.

Of its signatures a set needs to keep only the first ones in any order that
depends on the signature alone: the shared signature that comes first in that
order has all the other shared ones behind it. The order used here puts
signatures with rare elements first, which keeps passages that many texts
quote out of the join.

A short set can leave all parts of a signature empty, and then so do many
unlike sets. Such a signature is never given out. A set that would need one
gets the signatures of another deal of its elements as well; as similar sets
lack the same elements there, both go on to that deal, which has a signature
for them too.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from seqwatch.llm.words import mix


#: Up to so many differing elements there is a group of three parts for each. Above that there are half as many
#: groups, of two parts: a signature of a large set still holds several elements, so that texts don't meet over
#: one common n-gram, and its signatures stay few. Some groups more make up for empty parts.
SMALL = 12
#: What is added to a band's number for each further deal.
DEAL = 1 << 12
#: Frequencies of this and above count as one.
COMMONEST = (1 << 30) - 1


@lru_cache(maxsize=None)
def bands(percent: int, up_to: int) -> np.ndarray:
    """Largest size of each band; a band's largest set is 100 / percent times its smallest at most."""
    ends, low = [0], 1
    while ends[-1] < up_to:
        ends.append(low * 100 // percent)
        low = ends[-1] + 1
    return np.array(ends)


def _differing(percent: int, total_size: int) -> int:
    """Most elements in which two similar sets of this joint size differ."""
    return (100 - percent) * total_size // (100 + percent)


def _deal(elements: np.ndarray, common: np.ndarray, salt: int, most: int, differing: int) -> tuple[np.ndarray, bool]:
    """Signatures of one deal into parts, and whether an empty one was left out."""
    groups, parts = (most + 1, 3) if most <= SMALL else (most // 2 + most // 16 + 4, 2)
    total = groups * parts
    place = (mix(elements + np.uint64(salt)) % np.uint64(total)).astype(np.int64)
    held = np.zeros(total, np.uint64)
    np.add.at(held, place, mix(elements))
    rare = np.full(total, COMMONEST)
    np.minimum.at(rare, place, common)
    held, rare = held.reshape(groups, parts), rare.reshape(groups, parts)
    held = (held.sum(1, keepdims=True, dtype=np.uint64) - held).ravel()
    rare = np.stack([np.delete(rare, i, 1).min(1) for i in range(parts)], 1).ravel()
    value = mix(held + mix(np.arange(total, dtype=np.uint64) + np.uint64(salt << 32)))
    # Two differing elements spoil a group at most; every other one has a signature in common. Empty ones come last.
    keep = total - (groups - differing // 2) + 1
    # Rarity in the upper bits, then the signature's own; equal ones stay together.
    order = np.minimum(rare, COMMONEST).astype(np.uint64) << np.uint64(34) | value >> np.uint64(30)
    kept = order <= np.partition(order, keep - 1)[keep - 1]
    return value[kept & (held != 0)], bool((held[kept] == 0).any())


def signatures(elements: np.ndarray, frequency: np.ndarray, percent: int = 80) -> np.ndarray:
    """Signatures of one set of distinct 64-bit hashes; similar sets share at least one.

    ``frequency`` tells how common elements are, by the top bits of their
    hash (its length is a power of two). It only affects how many unlike sets
    meet, never which similar ones do.
    """
    size = len(elements)
    if not size:
        return elements
    ends = bands(percent, 1 << max(12, int(size * 2).bit_length()))
    own = int(np.searchsorted(ends, size))
    common = frequency[(elements >> np.uint64(64 - (len(frequency).bit_length() - 1))).astype(np.int64)]
    found = []
    for band in (own, own + 1):
        # The largest partner that this set can have in the band.
        partner = min(size * 100 // percent, int(ends[band]))
        if partner <= ends[band - 1]:
            continue
        most = _differing(percent, 2 * int(ends[band]))
        differing = _differing(percent, size + partner)
        if not differing:
            # Only an equal set is similar, so the whole set is the signature.
            found.append(mix(mix(elements).sum(keepdims=True, dtype=np.uint64) + np.uint64(band)))
            continue
        salt, again = band, True
        while again:
            values, again = _deal(elements, common, salt, most, differing)
            found.append(values)
            salt += DEAL
    return np.concatenate(found)

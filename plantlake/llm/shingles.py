"""Shingle sets inside one task: their MinHash half keys and summaries, and exact links within a bounded block."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

from plantlake.llm.words import lengths_to_offsets

PARITY_SKETCH_BITS = 1024
_SHINGLE_BATCH_SIZE = 4096


@cache
def _odd_multipliers(purpose: str, count: int) -> np.ndarray:
    return np.array(
        [
            xxh3_64_intdigest(f"{purpose} {number}".encode()) | 1
            for number in range(count)
        ],
        np.uint64,
    )


def tokenize_words(text: bytes) -> list[bytes]:
    """The runs between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def shingle_set(words: list[bytes], length: int) -> np.ndarray:
    """The distinct runs of so many words as sorted 64-bit hashes. Fewer words, but not none, are one shingle."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    count = max(1, len(words) - length + 1)
    weights = _odd_multipliers("position", length)[: len(words)]
    shingles = sum(
        hashes[position : position + count] * weight
        for position, weight in enumerate(weights)
    )
    shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


@dataclass(frozen=True)
class TensoredBanding:
    """Hash tables whose keys are all pairs within small collections of half keys (Andoni and Indyk, 2006).

    A collection of m half keys yields m(m-1)/2 tables, so the minhashes needed grow only with the square root
    of the number of tables. The defaults get 135 tables of four minhashes out of 60 minhashes, not 540.
    """

    hashes_per_half: int = 2
    halves_per_collection: int = 10
    collections: int = 3

    def miss_probability(self, similarity: float) -> float:
        """The chance that two sets of this Jaccard similarity meet in no table."""
        agree = similarity**self.hashes_per_half
        size = self.halves_per_collection
        return (
            (1 - agree) ** size + size * agree * (1 - agree) ** (size - 1)
        ) ** self.collections

    def half_keys(self, shingles: np.ndarray) -> np.ndarray:
        """The half keys of a non-empty set. Keys at different positions don't coincide."""
        count = self.hashes_per_half * self.halves_per_collection * self.collections
        orders = _odd_multipliers("order", count)[:, None]
        parts = (
            shingles[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        )
        minhashes = np.min([(orders * part).min(axis=1) for part in parts], axis=0)
        return minhashes.reshape(-1, self.hashes_per_half).sum(axis=1)


def compute_parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each class of hashes: whether the set has an odd number of them (Sandes, Teodoro and Melo, 2020)."""
    return np.packbits(
        np.bincount(
            shingles.view(np.int64) % PARITY_SKETCH_BITS, minlength=PARITY_SKETCH_BITS
        )
        % 2
    ).tobytes()


def difference_lower_bound(
    size: int, summary: np.ndarray, sizes: np.ndarray, summaries: np.ndarray
) -> np.ndarray:
    """In how many shingles a set differs from others at least: as many as their sizes do, or their summaries' bits."""
    differing_bits = np.bitwise_count(summaries ^ summary).sum(axis=1, dtype=np.int64)
    return np.maximum(np.abs(sizes - size), differing_bits)


def can_meet_threshold(
    differences: np.ndarray, joint_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Whether two sets, whose sizes add up to so much, link if they differ in no more than so many shingles."""
    return (joint_sizes - differences) * threshold.denominator >= (
        joint_sizes + differences
    ) * threshold.numerator


def max_match_size(size, shared, threshold: Fraction):
    """How large a set can be and still link with one of ``size`` shingles that has only ``shared`` to offer.

    Takes numbers, arrays or columns.
    """
    return (
        shared * (threshold.denominator + threshold.numerator) / threshold.numerator
        - size
    )


def cluster_by_jaccard(
    ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """For sets laid end to end, the smallest id that each reaches by links of at least the Jaccard threshold.

    Sets are compared in full. A comparison is skipped only if the two are connected already, or if their sizes
    and their shingles found in no other set rule out a link.
    """
    offsets = lengths_to_offsets(sizes)
    _, shingles, holders = np.unique(shingles, return_inverse=True, return_counts=True)
    reach = max_match_size(
        sizes, np.add.reduceat(holders[shingles] > 1, offsets[:-1]), threshold
    )
    groups = ids.copy()
    in_current = np.zeros(len(holders), bool)
    for current in range(1, len(ids)):
        own = shingles[offsets[current] : offsets[current + 1]]
        in_current[own] = True
        waiting = np.flatnonzero(
            (sizes[:current] <= reach[current]) & (sizes[current] <= reach[:current])
        )
        # A few first: one link to a group of copies settles all its members.
        at_once = 8
        while (waiting := waiting[groups[waiting] != groups[current]]).size:
            others = waiting[:at_once]
            waiting = waiting[at_once:]
            at_once = 4 * at_once
            starts = lengths_to_offsets(sizes[others])
            theirs = shingles[
                np.repeat(offsets[others] - starts[:-1], sizes[others])
                + np.arange(starts[-1])
            ]
            common = np.add.reduceat(in_current[theirs], starts[:-1])
            union = sizes[others] + sizes[current] - common
            linked = others[
                common * threshold.denominator >= union * threshold.numerator
            ]
            if linked.size:
                merged = np.unique(groups[np.append(linked, current)])
                groups[np.isin(groups, merged)] = merged[0]
        in_current[own] = False
    return groups

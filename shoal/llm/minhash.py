"""Executor-side helpers for the Jaccard join: shingling, MinHash signatures, Bayesian pruning, exact intersections."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoal.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
)

# Signatures store one byte per hash (b-bit MinHash, Li and König 2010) and are compared incrementally.
NUM_HASHES = 256
HASHES_PER_STEP = 32

_MULTIPLIERS = np.random.default_rng(0).integers(0, 1 << 32, NUM_HASHES, np.uint32) | 1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased `width`-word shingles, and their offsets.

    A text with fewer than `width` words yields one shingle, and a text without words yields none.
    """
    words = split_words(texts)
    lowercase_words = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_words), np.uint64, len(lowercase_words)
    )

    # Zero-pad each text so that the shingle of a short text does not extend into the next text.
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        rolling_hashes *= _GOLDEN_RATIO

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = rolling_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one MinHash signature of `NUM_HASHES` bytes per shingle set. Empty sets get all zeros."""
    signatures = np.zeros((len(offsets) - 1, NUM_HASHES), np.uint8)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    values = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    for hash_index, multiplier in enumerate(_MULTIPLIERS):
        min_hashes = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[nonempty_rows]
        )
        signatures[nonempty_rows, hash_index] = min_hashes & 0xFF
    return signatures


def band_width(threshold: float, tolerance: float) -> int:
    """Return the largest LSH band width with a false-negative rate at `threshold` within `tolerance`, or 1 if none."""
    valid_widths = [
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_HASHES // width) <= tolerance
    ]
    return max(valid_widths, default=1)


@dataclass(frozen=True)
class BayesianPruner:
    """Prunes candidate pairs once they are unlikely to reach the threshold (Satuluri and Parthasarathy 2012).

    `min_matches[i]` is the minimum cumulative number of matching hashes required to pass step i.
    """

    min_matches: tuple[int, ...]

    @classmethod
    def of(cls, threshold: float, tolerance: float) -> "BayesianPruner":
        """Build a pruner that requires P(similarity >= threshold | matches) >= `tolerance`, under a uniform prior."""
        bin_edges = np.linspace(0, 1, 2001)
        similarity = (bin_edges[:-1] + bin_edges[1:]) / 2
        # Different MinHash values collide with probability 1/256 when truncated to one byte.
        match_prob = similarity + (1 - similarity) / 256
        min_matches = []
        for num_compared in range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP):
            matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = density[:, bin_edges[1:] >= threshold].sum(
                axis=1
            ) / density.sum(axis=1)
            min_matches.append(int((posterior < tolerance).sum()))
        return cls(tuple(min_matches))

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right row indices of the candidate pairs that pass every pruning step."""
        matches = np.zeros(len(left), np.int16)
        for step, required_matches in enumerate(self.min_matches):
            hashes = signatures[
                :, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP
            ]
            for block_matches in np.bitwise_count(
                (hashes[left] == hashes[right]).view(np.uint64)
            ).T:
                matches += block_matches
            keep_mask = matches >= required_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right


def intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of sets, using bitmaps of shingles found in multiple sets."""
    set_ids, pair_indices = np.unique(np.stack([left, right]), return_inverse=True)
    sizes = offsets[set_ids + 1] - offsets[set_ids]
    _, shingle_ids, counts = np.unique(
        shingles[concat_ranges(offsets[set_ids], sizes)],
        return_inverse=True,
        return_counts=True,
    )
    is_shared = (counts > 1)[shingle_ids]
    rows = offsets_to_parent_indices(lengths_to_offsets(sizes))[is_shared]
    bits = lengths_to_offsets(counts > 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(set_ids), bits.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )

    batch_size = max(1, (1 << 18) // bitmaps.shape[1])
    batches = (
        pair_indices[:, start : start + batch_size]
        for start in range(0, len(left), batch_size)
    )
    return np.concatenate(
        [
            np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64)
            for a, b in batches
        ]
    )

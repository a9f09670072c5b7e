"""Task-local DartMinHash signatures and exact Jaccard similarity for weighted shingle sets."""

from collections.abc import Sequence
from itertools import count
from math import e, factorial

import numpy as np

from fleetmart.llm.batches import expand_counts

# A non-empty array of distinct element hashes, and their positive weights.
WeightedSet = tuple[np.ndarray, np.ndarray]

# SplitMix64 generator constants.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Lookup table mapping 16 random bits to a Poisson count with mean 1.
_POISSON_LIMITS = 2**16 * np.cumsum([1 / e / factorial(n) for n in range(10)])
_POISSON_COUNTS = _POISSON_LIMITS.searchsorted(np.arange(2**16)).astype(np.int8)
# Target number of darts per signature coordinate in each round. Most sets finish in two or three rounds.
_DARTS_PER_COORDINATE = 3
_NO_DART = np.iinfo(np.uint64).max


def weighted_shingles(word_hashes: np.ndarray, width: int) -> WeightedSet:
    """Return the hashes of the distinct `width`-word shingles and their counts.

    An input shorter than `width` produces a single shingle.
    """
    word_hashes, width = word_hashes.astype(np.uint64), min(width, word_hashes.size)
    hashes = np.ones(word_hashes.size - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes * _SPLITMIX_INCREMENT + word_hashes[offset : offset + hashes.size]
        )
    return np.unique(_mix_bits(hashes), return_counts=True)


def with_unit_weights(sets: Sequence[WeightedSet]) -> list[WeightedSet]:
    """Return the sets with every weight replaced by 1."""
    return [(elements, np.ones_like(weights)) for elements, weights in sets]


def compute_signatures(sets: Sequence[WeightedSet], size: int) -> np.ndarray:
    """Compute one signature row per set, holding the earliest dart for each of `size` coordinates.

    Each element has a weight-by-time plane divided into unit cells. A cell's hash determines its darts
    (pseudorandom points, one per cell on average), so they are the same for every set. A dart hits a set if it
    falls below the element's weight in that set. Two sets therefore agree on a coordinate with probability equal
    to their weighted Jaccard similarity. The cost is the total weight plus `size` log `size`, rather than their
    product. See Christiani, "DartMinHash" (2020).
    """
    return update_signatures(
        np.full((len(sets), size), _NO_DART, np.uint64), sets, base=0
    )


def update_signatures(
    base_signatures: np.ndarray, sets: Sequence[WeightedSet], base: int
) -> np.ndarray:
    """Compute the signatures of `sets` incrementally from those of the same elements at the lower weight `base`.

    Only darts between the two weights are generated, in rounds, until no later dart can change a signature.
    """
    signatures = base_signatures.copy()
    size = base_signatures.shape[1]
    elements, weights = map(np.concatenate, zip(*sets))
    set_ids = np.arange(len(sets)).repeat(
        [set_elements.size for set_elements, _ in sets]
    )
    steps_per_round = np.ceil(
        _DARTS_PER_COORDINATE * size / np.bincount(set_ids, weights)
    ).astype(np.int64)
    element_idx, weight_offsets = expand_counts(
        np.ceil(weights).astype(np.int64) - base
    )
    column_hashes = _hash(elements[element_idx], base + weight_offsets)
    set_ids = set_ids[element_idx]
    weight_limits = (
        np.minimum(weights[element_idx] - base - weight_offsets, 1) * 2**16
    ).astype(np.uint64)
    for round_idx in count():
        if not column_hashes.size:
            return signatures
        column_idx, time_steps = expand_counts(steps_per_round[set_ids])
        time_steps += (round_idx * steps_per_round[set_ids])[column_idx]
        cell_hashes = _hash(column_hashes[column_idx], time_steps)
        cell_idx, dart_idx = expand_counts(
            _POISSON_COUNTS[cell_hashes.astype(np.uint16)]
        )
        darts = _hash(cell_hashes[cell_idx], dart_idx)
        column_idx = column_idx[cell_idx]
        # Dart bit layout: time within the cell (32), weight within the cell (16), signature coordinate (16).
        arrival_times = time_steps.view(np.uint64)[cell_idx] << 32 | darts >> 32
        arrival_times[darts >> 16 & 0xFFFF >= weight_limits[column_idx]] = _NO_DART
        coordinates = ((darts & 0xFFFF) * size >> 16).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            (set_ids * size)[column_idx] + coordinates,
            arrival_times,
        )
        is_active = (signatures.max(axis=1) >> 32 >= (round_idx + 1) * steps_per_round)[
            set_ids
        ]
        column_hashes = column_hashes[is_active]
        set_ids = set_ids[is_active]
        weight_limits = weight_limits[is_active]


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and return a signed hash per band."""
    return (
        _hash(signatures, np.arange(signatures.shape[1]))
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def merge_similar(
    sets: Sequence[WeightedSet], labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Relabel weighted sets so that any two with a Jaccard similarity of at least `threshold` share a label.

    A pair is compared only if its labels still differ and both sets share enough elements with other sets
    to reach the threshold.
    """
    # Numbering each occurrence of an element reduces integer-weighted sets to unweighted sets.
    element_idx, occurrence = expand_counts(
        np.concatenate([weights for _, weights in sets])
    )
    tokens = _hash(
        np.concatenate([elements for elements, _ in sets])[element_idx], occurrence
    )
    _, tokens, token_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    sizes = np.array([weights.sum() for _, weights in sets])
    shared_tokens = [
        token_ids[token_counts[token_ids] > 1]
        for token_ids in np.split(tokens, sizes.cumsum()[:-1])
    ]
    shared_sizes = np.array([token_ids.size for token_ids in shared_tokens])
    labels = labels.copy()
    in_current_set = np.zeros(token_counts.size, bool)

    def filter_by_jaccard(
        set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps / (sizes[set_id] + sizes[candidates] - overlaps) >= threshold
        ]

    for set_id, token_ids in enumerate(shared_tokens):
        candidates = np.flatnonzero(labels[:set_id] != labels[set_id])
        candidates = filter_by_jaccard(
            set_id, candidates, np.minimum(token_ids.size, shared_sizes[candidates])
        )
        in_current_set[token_ids] = True
        overlaps = np.array(
            [
                np.count_nonzero(in_current_set[shared_tokens[candidate]])
                for candidate in candidates
            ]
        )
        in_current_set[token_ids] = False
        for label in set(labels[filter_by_jaccard(set_id, candidates, overlaps)]):
            labels[labels == label] = labels[set_id]
    return labels


def _hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    return _mix_bits(state + (value.astype(np.uint64) + 1) * _SPLITMIX_INCREMENT)


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> 30) * _FIRST_MULTIPLIER
    bits = (bits ^ bits >> 27) * _SECOND_MULTIPLIER
    return bits ^ bits >> 31

"""DartMinHash: weighted set signatures at a cost additive in set size and signature size.

Each element's hash seeds random points ("darts") in a weight-by-rank plane. A dart hits a set if
its weight coordinate is below the element's weight. Darts are hashed to signature slots, and
each slot keeps the dart with the minimum rank. Two signatures match in a slot with probability
equal to the sets' weighted Jaccard similarity. See Christiani, "DartMinHash: Fast
Sketching for Weighted Sets" (2020).
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from barmart.llm.arrays import combine, expand_counts, mix64

# Cells have unit area. Comparing a cell's hash to the thresholds samples its Poisson(1) dart count.
_POISSON_PMF = [1 / math.e / math.factorial(k) for k in range(14)]
_POISSON_CDF_THRESHOLDS = (np.cumsum(_POISSON_PMF) * 2.0**64).astype(np.uint64)


class WeightedSets(NamedTuple):
    """Parallel arrays of each element's zero-based set id, 64-bit hash and positive weight."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def only(self, selector: np.ndarray) -> "WeightedSets":
        """Select entries by index array or boolean mask."""
        return WeightedSets(*(column[selector] for column in self))


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a row of ``num_hashes`` dart fingerprints per set, all zeros for an empty set."""
    total_weights = np.bincount(sets.owners, sets.weights)
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    signatures = np.zeros(min_ranks.shape, np.uint64)
    # This many darts usually fill every slot; sets with empty slots are retried with twice as many.
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(sets.owners):
        for set_ids, ranks, fingerprints in _generate_darts(
            sets, num_darts / total_weights[sets.owners]
        ):
            slots = set_ids * num_hashes + (fingerprints % np.uint64(num_hashes)).view(
                np.int64
            )
            np.minimum.at(min_ranks.ravel(), slots, ranks)
            is_min_rank = ranks == min_ranks.ravel()[slots]
            signatures.ravel()[slots[is_min_rank]] = fingerprints[is_min_rank]
        sets = sets.only(np.isinf(min_ranks).any(axis=1)[sets.owners])
        num_darts *= 2
    return signatures


def _generate_darts(
    sets: WeightedSets, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield hits up to each entry's rank limit, from regions that double in size on each axis."""
    for weight_level in count():
        active_idx = np.flatnonzero(sets.weights > 2**weight_level - 1)
        if not len(active_idx):
            return
        for rank_level in count():
            active_idx = active_idx[rank_limits[active_idx] > 2**rank_level - 1]
            if not len(active_idx):
                break
            yield _generate_region_darts(
                sets.only(active_idx), rank_limits[active_idx], weight_level, rank_level
            )


def _generate_region_darts(
    sets: WeightedSets, rank_limits: np.ndarray, weight_level: int, rank_level: int
) -> tuple[np.ndarray, ...]:
    """Return the set ids, ranks and fingerprints of one region's hits within the rank limits."""
    width, height = 2**weight_level, 2**rank_level
    # The region has ``height`` columns and ``width`` rows of cells; the bounds are in cell units.
    weight_bounds = np.minimum((sets.weights - (width - 1)) * (height / width), height)
    rank_bounds = np.minimum((rank_limits - (height - 1)) * (width / height), width)
    row_counts = np.ceil(rank_bounds).astype(np.int64)
    entry_idx, cell_idx = expand_counts(
        np.ceil(weight_bounds).astype(np.int64) * row_counts
    )
    column, row = np.divmod(cell_idx, row_counts[entry_idx])
    region_hashes = combine(sets.elements, np.array([weight_level << 8 | rank_level]))
    cell_hashes = combine(region_hashes[entry_idx], column * width + row)

    cell_idx, dart_idx = expand_counts(
        np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_hashes)
    )
    entry_idx = entry_idx[cell_idx]
    dart_hashes = combine(cell_hashes[cell_idx], dart_idx)
    offsets = dart_hashes.view(np.uint32).reshape(-1, 2) / 2**32
    weight = column[cell_idx] + offsets[:, 0]
    rank = row[cell_idx] + offsets[:, 1]
    hit_idx = np.flatnonzero(
        (weight < weight_bounds[entry_idx]) & (rank < rank_bounds[entry_idx])
    )
    return (
        sets.owners[entry_idx[hit_idx]],
        height - 1 + rank[hit_idx] * (height / width),
        mix64(dart_hashes[hit_idx]),
    )

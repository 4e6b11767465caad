"""Bags of word shingles, their BagMinHash signatures (Ertl 2018) and their exact weighted Jaccard similarity.

Each unit of a shingle's weight is a Poisson process whose points are assigned to random slots, and a signature stores
the minimum arrival time per slot. Two bags match in a slot exactly when that point comes from a shared unit, which
happens with probability sum(min) / sum(max). Units form a hierarchy: a range of units is a single process with the
sum of their rates, and is bisected only while its first point could still lower a slot minimum.
"""

from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from starloom.llm.arrays import (
    ODD_MULTIPLIER,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    expand_ranges,
)

# Times are integer ticks, so that sums do not depend on summation order.
_TICKS_PER_TIME_UNIT = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max
_SHINGLE_BITS = 50
_SHINGLES_PER_PRODUCT = 2048


class ShingleBags(NamedTuple):
    """The distinct shingles of each text and their occurrence counts."""

    shingles: RaggedArray
    weights: np.ndarray

    def units(self) -> RaggedArray:
        """Expand each bag into a set with one element per occurrence, so that intersection size equals sum(min)."""
        shingle_ids, occurrence_ids = expand_ranges(0, self.weights)
        units = self.shingles.values[shingle_ids] + mix64(
            occurrence_ids.astype(np.uint64)
        )
        return RaggedArray(
            units, lengths_to_offsets(self.weights)[self.shingles.offsets]
        )


def build_shingle_bags(words: RaggedArray, shingle_size: int) -> ShingleBags:
    """Count the `shingle_size`-word shingles of each text in a batch. A shorter, non-empty text yields one shingle."""
    padded_words, positions = words.padded(shingle_size - 1, 0)
    padded_words = padded_words.view(np.uint64)
    bag_ids, starts = expand_ranges(
        words.offsets[:-1],
        np.maximum(words.lengths - shingle_size + 1, words.lengths > 0),
    )
    hashes = np.zeros(len(padded_words) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes = hashes * ODD_MULTIPLIER + padded_words[shift : shift + len(hashes)]
    keys = bag_ids.astype(np.uint64) << _SHINGLE_BITS | mix64(
        hashes[positions[starts]]
    ) >> (64 - _SHINGLE_BITS)
    keys, weights = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        keys, np.arange(len(words) + 1, dtype=np.uint64) << _SHINGLE_BITS
    )
    return ShingleBags(RaggedArray(keys & (2**_SHINGLE_BITS - 1), offsets), weights)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute BagMinHash signatures as one row of `num_slots` values per bag."""
    signatures = np.full((len(bags.shingles), num_slots), _INFINITE_TIME)
    bag_ids = bags.shingles.owners
    seeds = mix64(bags.shingles.values + ODD_MULTIPLIER)
    _update_slot_minima(signatures, bag_ids, seeds, _exponential_wait_times(seeds))

    ranges = _PoissonProcesses.above_first_unit(bag_ids, seeds, bags.weights)
    while len(ranges.bag):
        ranges = ranges.where(
            (ranges.low < ranges.weight)
            & (ranges.time < signatures.max(axis=1)[ranges.bag])
        )
        units = ranges.where(ranges.width == 1)
        _update_slot_minima(signatures, units.bag, units.seed, units.time)
        ranges = ranges.where(ranges.width > 1).halves()
    return signatures


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the weighted Jaccard similarity of two non-empty bags, given as rows of `ShingleBags.units`."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def pairwise_weighted_jaccard(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the similarity of every (left, right) bag pair by multiplying indicator matrices of shared units."""
    codes, uniques = pd.factorize(np.concatenate([left.values, right.values]))
    sides = list(zip((left, right), np.split(codes, [len(left.values)]), strict=True))
    pair_counts = np.multiply(
        *(np.bincount(side_codes, minlength=len(uniques)) for _, side_codes in sides)
    )
    intersection_sizes = np.zeros((len(left), len(right)))

    # Most units are shared by exactly one (left, right) pair and are cheaper to count directly.
    np.add.at(
        intersection_sizes,
        tuple(_build_unit_postings(*side, pair_counts == 1)[1] for side in sides),
        1,
    )
    postings = [_build_unit_postings(*side, pair_counts > 1) for side in sides]
    num_cols = np.count_nonzero(pair_counts > 1)
    for start in range(0, num_cols, _SHINGLES_PER_PRODUCT):
        stop = min(start + _SHINGLES_PER_PRODUCT, num_cols)
        matrices = []
        for bags, (columns, bag_ids) in zip((left, right), postings, strict=True):
            chunk = slice(*np.searchsorted(columns, [start, stop]))
            matrices.append(np.zeros((len(bags), stop - start), np.float32))
            matrices[-1][bag_ids[chunk], columns[chunk] - start] = 1
        intersection_sizes += matrices[0] @ matrices[1].T
    return intersection_sizes / (
        left.lengths[:, None] + right.lengths - intersection_sizes
    )


def _build_unit_postings(
    bags: RaggedArray, codes: np.ndarray, unit_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (unit, bag) postings sorted by unit, with the selected units renumbered from 0."""
    is_selected = unit_mask[codes]
    columns = (np.cumsum(unit_mask) - 1)[codes[is_selected]]
    order = np.argsort(columns)
    return columns[order], bags.owners[is_selected][order]


class _PoissonProcesses(NamedTuple):
    """Poisson processes for shingle weight units `low` to `low + width - 1`. `time` is the first arrival time."""

    bag: np.ndarray
    weight: np.ndarray
    seed: np.ndarray
    low: np.ndarray
    width: np.ndarray
    time: np.ndarray

    @classmethod
    def above_first_unit(
        cls, bag_ids: np.ndarray, seeds: np.ndarray, weights: np.ndarray
    ) -> Self:
        """Create processes for the ranges of 1, 2, 4, ... units that cover each weight beyond its first unit."""
        shingle_ids, level = expand_ranges(0, np.frexp(weights - 1)[1])
        seed = mix64(seeds[shingle_ids] ^ (level + 3).astype(np.uint64))
        width = 1 << level
        return cls(
            bag_ids[shingle_ids],
            weights[shingle_ids],
            seed,
            width,
            width,
            _exponential_wait_times(seed) // width,
        )

    def where(self, mask: np.ndarray) -> Self:
        return self._make(field[mask] for field in self)

    def halves(self) -> Self:
        """Bisect each process. A randomly chosen half inherits the first point, and the other samples a later one."""
        parent = self._make(np.repeat(field, 2) for field in self)
        is_upper = np.arange(len(parent.bag), dtype=np.uint64) % 2
        seed = mix64(parent.seed ^ (is_upper + 1))
        width = parent.width // 2
        time = parent.time + np.where(
            parent.seed % 2 == is_upper, 0, _exponential_wait_times(seed) // width
        )
        return parent._replace(
            seed=seed, low=parent.low + width * (is_upper == 1), width=width, time=time
        )


def _exponential_wait_times(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper bits of random integers to exponential waiting times with rate 1, in ticks."""
    uniform = ((random_bits >> 20).view(np.int64) + 1) * 2.0**-44
    return (np.log(uniform) * -_TICKS_PER_TIME_UNIT).astype(np.int64)


def _update_slot_minima(
    signatures: np.ndarray, bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray
) -> None:
    """Update `signatures` in place, advancing each single-unit process until it cannot lower any slot of its bag."""
    num_slots, num_drawn = signatures.shape[1], 0
    random_bits, times = seeds[None], times[None]
    while len(bag_ids):
        slot = ((random_bits & (2**20 - 1)) * num_slots >> 20).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            (bag_ids * num_slots + slot).reshape(-1),
            times.reshape(-1),
        )
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_ids])
        bag_ids, seeds = bag_ids[active], seeds[active]

        # Small bags need many points per unit, so sample in increasingly large batches.
        counters = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 3, dtype=np.uint64
        )
        random_bits = mix64(seeds + counters[:, None] * ODD_MULTIPLIER)
        wait_times = _exponential_wait_times(random_bits)
        times = times[-1, active] + (
            wait_times if len(counters) == 1 else wait_times.cumsum(axis=0)
        )
        num_drawn += len(counters)

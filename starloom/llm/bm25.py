"""A BM25 inverted index with threshold search using block-max WAND (Ding and Suel 2011).

Scores are normalized by each entry's self-score, so one threshold works for entries of any length. All posting lists
share the same block boundaries. This allows upper bounds to be vectorized across many queries, so cursors only
traverse the few blocks that remain after pruning.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd

from starloom.llm.arrays import RaggedArray, lengths_to_offsets, expand_ranges

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4

# Bounds and scores are summed in different orders, so allow for floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


def inverse_document_frequency(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute the IDF of terms that occur in `doc_freqs` of `num_docs` documents. The result is always positive."""
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


class BlockMaxIndex:
    """An inverted index over entries, each a non-empty row of hashed words. `idf` is indexed by word hash."""

    def __init__(self, entries: RaggedArray, idf: pd.Series, mean_length: float):
        idf = idf.sort_values(kind="stable")
        self._terms = idf.index
        self.blocks = -(-len(entries) // BLOCK_ENTRIES)

        keys = self._terms.get_indexer(entries.values) * len(entries) + entries.owners
        keys, term_freqs = np.unique(keys, return_counts=True)
        term, self._entry = np.divmod(keys, len(entries))
        saturation = K1 * (1 - B + B * entries.lengths[self._entry] / mean_length)
        scores = (
            idf.to_numpy()[term] * term_freqs * (K1 + 1) / (term_freqs + saturation)
        )
        self._score = scores / np.bincount(self._entry, scores)[self._entry]

        # A cell is the segment of a posting list that falls within one block.
        cells, starts = np.unique(
            term * self.blocks + self._entry // BLOCK_ENTRIES, return_index=True
        )
        self._cells, self._cell_block = pd.Index(cells), cells % self.blocks
        self._cell_postings = np.append(starts, len(term))
        self._cell_max = np.maximum.reduceat(self._score, starts)
        self._term_cells = np.searchsorted(cells, np.arange(len(idf) + 1) * self.blocks)
        self._term_max = np.maximum.reduceat(self._cell_max, self._term_cells[:-1])

    def search(
        self, queries: RaggedArray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) with a score of at least `threshold`. Query terms are deduplicated."""
        term = self._terms.get_indexer(queries.values)
        keys = np.sort((queries.owners << 32 | term)[term >= 0])
        keys = keys[np.diff(keys, prepend=-1) != 0]
        terms = RaggedArray(
            keys & (2**32 - 1), np.searchsorted(keys, np.arange(len(queries) + 1) << 32)
        )

        query, block = self._candidate_blocks(terms, threshold - _ROUNDING_TOLERANCE)
        candidate_terms = terms.take(query)
        cell = self._cells.get_indexer(
            candidate_terms.values * self.blocks + block[candidate_terms.owners]
        )
        candidate_ids = candidate_terms.owners[cell >= 0]
        cell = cell[cell >= 0]
        cells = RaggedArray(
            cell, lengths_to_offsets(np.bincount(candidate_ids, minlength=len(query)))
        )
        upper_bounds = np.bincount(candidate_ids, self._cell_max[cell], len(query))
        for candidate_id in np.flatnonzero(
            upper_bounds >= threshold - _ROUNDING_TOLERANCE
        ).tolist():
            for entry, score in self._wand(cells[candidate_id], threshold):
                yield int(query[candidate_id]), entry, score

    def _candidate_blocks(
        self, terms: RaggedArray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) pairs whose score upper bound reaches the threshold.

        A query's most frequent terms come first and have the longest posting lists. These lists are skipped while
        their cumulative maximum score is below half the threshold, and their maxima are added to every block instead.
        """
        query, term = terms.owners, terms.values
        prefix_sums = np.concatenate([[0], np.cumsum(self._term_max[term])])
        should_scan = (
            prefix_sums[1:] - prefix_sums[terms.offsets[query]] >= threshold / 2
        )
        skipped_bounds = np.bincount(
            query[~should_scan], self._term_max[term[~should_scan]], len(terms)
        )
        query = query[should_scan]
        term = term[should_scan]
        pair_ids, cell = expand_ranges(
            self._term_cells[term], self._term_cells[term + 1] - self._term_cells[term]
        )
        block_bounds = np.bincount(
            (query * self.blocks)[pair_ids] + self._cell_block[cell],
            self._cell_max[cell],
            len(terms) * self.blocks,
        )
        return np.nonzero(
            block_bounds.reshape(len(terms), self.blocks)
            >= threshold - skipped_bounds[:, None]
        )

    def _wand(self, cells: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """Run WAND on one block. The pivot is the first entry where the cumulative block maxima reach the threshold."""
        starts = self._cell_postings[cells]
        ends = self._cell_postings[cells + 1]
        fields = (self._entry[starts], starts, ends, self._cell_max[cells])
        cursors = list(zip(*(field.tolist() for field in fields), strict=True))
        while cursors:
            cursors.sort()
            cursor_bounds = zip(
                cursors, accumulate(cursor[3] for cursor in cursors), strict=True
            )
            pivot = next(
                (
                    cursor[0]
                    for cursor, bound in cursor_bounds
                    if bound >= threshold - _ROUNDING_TOLERANCE
                ),
                None,
            )
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                score = sum(
                    self._score.item(posting)
                    for entry, posting, _, _ in cursors
                    if entry == pivot
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            cursors = list(self._advanced(cursors, pivot))

    def _advanced(self, cursors: list[tuple], target: int) -> Iterator[tuple]:
        for _, posting, end, bound in cursors:
            while posting < end and self._entry.item(posting) < target:
                posting += 1
            if posting < end:
                yield self._entry.item(posting), posting, end, bound

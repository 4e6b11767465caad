"""A fixed vocabulary of byte-level subword pieces, and the lattice of all word segmentations it allows."""

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import lengths_to_offsets, expand_ranges

# Longer words are split into chunks of this many bytes before segmentation to prevent probability underflow.
RUN_BYTES = 32


class Vocabulary:
    """A trie of subword pieces. Every single byte is included as a piece, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
        prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self.size = len(pieces)
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(self.size)
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Read a tiktoken rank file, in which each line starts with a base64-encoded piece."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )

    def descend(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or the root (0) if no piece has that prefix."""
        return self._steps.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space. Nodes are byte boundaries."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        word_lengths = pc.binary_length(prefixed_words).to_numpy()
        self._words = len(words)
        self._word_of_run, chunk_index = expand_ranges(0, -(-word_lengths // RUN_BYTES))
        chunk_lengths = np.minimum(
            word_lengths[self._word_of_run] - chunk_index * RUN_BYTES, RUN_BYTES
        )
        offsets = lengths_to_offsets(chunk_lengths + 1)
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._nodes = offsets[-1]
        text_bytes = np.frombuffer(
            prefixed_words.buffers()[2], np.uint8, word_lengths.sum()
        )
        self._edges = list(
            self._find_edges(
                vocabulary,
                np.insert(text_bytes, np.cumsum(chunk_lengths), 0),
                chunk_lengths,
            )
        )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word, marginalized over all its segmentations."""
        return np.bincount(
            self._word_of_run,
            np.log(self._forward(probabilities)[self._last]),
            self._words,
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using the forward-backward algorithm."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._nodes)
        backward[self._last] = word_counts[self._word_of_run] / forward[self._last]
        counts = np.zeros(len(probabilities))
        for source, target, piece in reversed(self._edges):
            backward_term = probabilities[piece] * backward[target]
            backward[source] += backward_term
            np.add.at(counts, piece, forward[source] * backward_term)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._nodes)
        forward[self._first] = 1
        for source, target, piece in self._edges:
            forward[target] += forward[source] * probabilities[piece]
        return forward

    def _find_edges(
        self, vocabulary: Vocabulary, next_bytes: np.ndarray, chunk_lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (source, target, piece) edges in topological order. No node occurs twice in a batch."""
        for start in range(chunk_lengths.max(initial=0)):
            source = self._first[chunk_lengths > start] + start
            last = self._last[chunk_lengths > start]
            trie_nodes = np.zeros(len(source), np.int64)
            width = 0
            while len(source):
                trie_nodes = vocabulary.descend(trie_nodes, next_bytes[source + width])
                width += 1
                piece = vocabulary.piece_at[trie_nodes]
                matched = np.flatnonzero((trie_nodes > 0) & (piece >= 0))
                yield source[matched], source[matched] + width, piece[matched]
                active = np.flatnonzero((trie_nodes > 0) & (source + width < last))
                source = source[active]
                last = last[active]
                trie_nodes = trie_nodes[active]

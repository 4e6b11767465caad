"""A small neural network that predicts a masked token from its left and right context.

The output is a hierarchical softmax: a token ID is predicted digit by digit, using three small softmaxes instead of
one over the whole vocabulary. Each digit's unnormalized probability is its corpus frequency given the preceding
digits, times a factor computed from the context window. The network therefore starts as a unigram model, and its
probabilities always sum to 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import RaggedArray

DIGITS = 3
BATCH_TOKENS = 1024

# Logits are clipped to this magnitude so that exp() does not overflow in float32.
_MAX_LOGIT = 30

# Batches are multiplied in this many chunks, each small enough for BLAS to skip its packing step.
_MATMUL_CHUNKS = 8


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: `window` context tokens per side, embeddings of size `width`, and `hidden` hidden units."""

    window: int = 2
    width: int = 16
    hidden: int = 32
    radix: int = 24

    @property
    def tokens(self) -> int:
        """The vocabulary size, which is also the ID of the padding token."""
        return self.radix**DIGITS

    @property
    def layers(self) -> list[tuple[int, int]]:
        input_dim = 2 * self.window * self.width
        return [
            (self.tokens + 1, self.width),
            (input_dim, self.hidden),
            (self.hidden, DIGITS * self.radix),
        ]

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split `weights` into views of the embeddings, the hidden layer and the output layer."""
        remaining, views = weights.reshape(-1), []
        for rows, columns in self.layers:
            views.append(remaining[: rows * columns].reshape(rows, columns))
            remaining = remaining[rows * columns :]
        return views

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize all weights as one matrix with `width` columns, so that they can be averaged row by row."""
        weights = np.zeros(
            (math.ceil(sum(map(math.prod, self.layers)) / self.width), self.width),
            np.float32,
        )
        (embeddings, hidden_layer, _), rng = self.split(weights), np.random.default_rng(
            seed
        )
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_layer[:] = rng.normal(0, len(hidden_layer) ** -0.5, hidden_layer.shape)
        return weights


class WindowNetwork:
    """A masked-token predictor whose weights adjust the prior digit frequencies based on context."""

    def __init__(
        self, shape: NetworkShape, token_counts: np.ndarray, weights: np.ndarray
    ):
        self.shape = shape
        self.token_counts = token_counts
        self.weights = weights
        radix, levels = shape.radix, np.arange(DIGITS)
        digit_counts = [
            (token_counts + 0.5).reshape(radix**level, radix, -1).sum(axis=2)
            for level in range(DIGITS)
        ]
        digit_counts = np.concatenate(digit_counts)
        self._frequencies = (
            digit_counts / digit_counts.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        prefixes = (np.arange(shape.tokens + 1) % shape.tokens)[
            :, None
        ] // radix ** levels[::-1]
        self._prefix = prefixes // radix + (radix**levels - 1) // (radix - 1)
        self._digit = prefixes % radix

    def log_probabilities(self, sequences: RaggedArray) -> np.ndarray:
        """Return the log-probability of each token given its context window."""
        stream, positions = sequences.padded(self.shape.window, self.shape.tokens)
        log_probs = [np.zeros(self.shape.window)]
        for segment in self.segments(stream):
            *_, scores, normalizers, target_idx = self._forward(segment)
            log_probs.append(
                np.log(scores.take(target_idx) / normalizers).reshape(-1, DIGITS)
                @ np.ones(DIGITS)
            )
        return np.concatenate(log_probs)[positions]

    def segments(self, stream: np.ndarray) -> Iterator[np.ndarray]:
        """Split a padded token stream into batches that overlap enough to give each token its full context."""
        overlap = 2 * self.shape.window
        for start in range(0, len(stream) - overlap, BATCH_TOKENS):
            yield stream[start : start + BATCH_TOKENS + overlap]

    def gradients(
        self, segment: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return gradients of the summed loss for each position's embedding, the hidden layer and the output layer."""
        (_, hidden_layer, output_layer), window = (
            self.shape.split(self.weights),
            self.shape.window,
        )
        inputs, hidden, scores, normalizers, target_idx = self._forward(segment)
        scores /= normalizers[:, None]
        scores.reshape(-1)[target_idx] -= 1
        logit_grads = scores.reshape(len(hidden), -1)
        logit_grads[segment[window:-window] == self.shape.tokens] = 0
        hidden_grads = _chunked_matmul(logit_grads, output_layer.T) * (
            1 - hidden * hidden
        )
        embedding_grads = np.zeros((len(segment), self.shape.width), np.float32)
        context_grads = hidden_grads @ np.ascontiguousarray(
            hidden_layer.reshape(2 * window, self.shape.width, -1).mT
        )
        for shifted_view, grad in zip(
            self._neighbours(embedding_grads), context_grads, strict=True
        ):
            shifted_view += grad
        return (
            embedding_grads,
            _chunked_transpose_matmul(inputs, hidden_grads),
            _chunked_transpose_matmul(hidden, logit_grads),
        )

    def _forward(self, segment: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass.

        Return the inputs, hidden activations, unnormalized digit probabilities, their normalizers, and the flat
        indices of the target digits.
        """
        (embeddings, hidden_layer, output_layer), radix = (
            self.shape.split(self.weights),
            self.shape.radix,
        )
        targets = segment[self.shape.window : -self.shape.window]
        inputs = embeddings.take(np.array(self._neighbours(segment)).T, axis=0).reshape(
            len(targets), -1
        )
        hidden = np.tanh(_chunked_matmul(inputs, hidden_layer))
        scores = _chunked_matmul(hidden, output_layer).reshape(-1, radix)
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores *= self._frequencies.take(
            self._prefix.take(targets, axis=0).reshape(-1), axis=0
        )
        target_idx = np.arange(0, scores.size, radix) + self._digit.take(
            targets, axis=0
        ).reshape(-1)
        return inputs, hidden, scores, scores @ np.ones(radix, np.float32), target_idx

    def _neighbours(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return a shifted view of `rows` for each offset in the context window, excluding the masked position."""
        window = self.shape.window
        return [
            rows[shift : len(rows) - 2 * window + shift]
            for shift in range(2 * window + 1)
            if shift != window
        ]


class AdaGradTrainer:
    """Train a copy of a network with AdaGrad. Embeddings use row-wise AdaGrad, with one step size per row."""

    def __init__(self, start: WindowNetwork, learning_rate: float):
        # A plain copy would keep the unpickled dtype object, for which `np.add.at` takes a far slower path.
        self.network = WindowNetwork(
            start.shape, start.token_counts, start.weights.astype(np.float32)
        )
        self._rate = np.float32(learning_rate)
        self._embeddings, *self._layers = start.shape.split(self.network.weights)
        self._row_squares = np.full(len(self._embeddings), 0.01, np.float32)
        self._squares = [np.ones_like(layer) for layer in self._layers]

    def learn(self, sequences: RaggedArray) -> None:
        shape = self.network.shape
        for segment in self.network.segments(
            sequences.padded(shape.window, shape.tokens)[0]
        ):
            embedding_grads, *layer_grads = self.network.gradients(segment)
            for layer, accumulator, grad in zip(
                self._layers, self._squares, layer_grads, strict=True
            ):
                accumulator += grad * grad
                layer -= self._rate * grad / np.sqrt(accumulator)
            np.add.at(
                self._row_squares,
                segment,
                np.einsum("ij,ij->i", embedding_grads, embedding_grads) / shape.width,
            )
            embedding_grads *= (-self._rate / np.sqrt(self._row_squares[segment]))[
                :, None
            ]
            flat_idx = segment[:, None] * shape.width + np.arange(shape.width)
            np.add.at(
                self._embeddings.reshape(-1),
                flat_idx.reshape(-1),
                embedding_grads.reshape(-1),
            )


def _chunked_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right` in row chunks."""
    return (_split_into_chunks(left) @ np.ascontiguousarray(right)).reshape(
        len(left), -1
    )


def _chunked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in row chunks."""
    return (_split_into_chunks(left).mT @ _split_into_chunks(right)).sum(axis=0)


def _split_into_chunks(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(math.gcd(len(matrix), _MATMUL_CHUNKS), -1, matrix.shape[1])

"""A small byte-level convolutional network for binary text classification.

    bytes -> embeddings -> convolution over WIDTH bytes -> max pooling per chunk -> hidden layer
          -> mean and max pooling over all chunks -> probability

A chunk is two strides long and a new one begins at every stride, so chunks overlap by half and cover the whole text.
The convolution runs once per stride, and each chunk takes the element-wise maximum of its two max-pooled strides.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PADDING = 256
SYMBOLS = PADDING + 1
EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 5, 32, 32
STRIDE = 64
# Number of strides convolved at a time, sized to fit in the CPU cache.
STRIDES_PER_BLOCK = 512


class Strides(NamedTuple):
    """Texts split into one row of `symbols` per stride, each extended with the lookahead bytes the filters need.

    `firsts` and `counts` hold each text's first row index and row count. `following` holds the index of the row that
    each row is paired with to form a chunk.
    """

    symbols: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    following: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Strides":
        counts = np.array([len(text) // STRIDE + 1 for text in texts])
        first_rows = np.cumsum(counts) - counts
        flat = np.full(counts.sum() * STRIDE, PADDING, np.int16)
        for text, start in zip(texts, first_rows * STRIDE):
            flat[start : start + len(text)] = np.frombuffer(text, np.uint8)
        rows = flat.reshape(-1, STRIDE)
        last_rows = first_rows + counts - 1
        lookahead = np.roll(rows[:, : WIDTH - 1], -1, axis=0)
        lookahead[last_rows] = PADDING
        # Pair the last stride with the previous one, so that the final chunk is not needlessly short.
        following = np.arange(len(rows)) + 1
        following[last_rows] = np.maximum(last_rows - 1, first_rows)
        return cls(np.hstack([rows, lookahead]), first_rows, counts, following)


class ByteNetwork(NamedTuple):
    """The network's weights. The same structure is used for their gradients."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights with a zero output layer, so every text starts with probability 0.5."""
        hidden = rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN))
        weights = (
            rng.normal(0, 1, (SYMBOLS, EMBEDDING)),
            rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)),
            hidden,
            # A random filter's maximum over a chunk is about 2; this bias centres the hidden units on that value.
            -2 * hidden.sum(axis=0),
            np.zeros(2 * HIDDEN),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        strides = Strides.of(texts)
        return self._combine(strides, self._convolve(strides.symbols))[-1]

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss. Max pooling backpropagates only to the argmax position."""
        strides = Strides.of(texts)
        argmax = np.zeros((len(strides.symbols), FILTERS), np.int8)
        stride_max = self._convolve(strides.symbols, argmax)
        chunk_max, activations, pooled, probabilities = self._combine(
            strides, stride_max
        )

        grad_logits = ((probabilities - labels) / len(texts)).astype(stride_max.dtype)
        text_idx = np.repeat(np.arange(len(texts)), strides.counts)
        max_mask = (activations == pooled[text_idx, HIDDEN:]).astype(stride_max.dtype)
        max_mask /= np.add.reduceat(max_mask, strides.firsts)[text_idx]
        grad_mean = (grad_logits / strides.counts).astype(stride_max.dtype)[
            text_idx, None
        ] * self.output[:HIDDEN]
        grad_hidden = (
            grad_mean + grad_logits[text_idx, None] * self.output[HIDDEN:] * max_mask
        ) * (activations > 0)
        grad_chunks = grad_hidden @ self.hidden.T

        filter_idx = np.arange(FILTERS)
        rows = np.where(
            chunk_max == stride_max,
            np.arange(len(stride_max))[:, None],
            strides.following[:, None],
        )
        positions = rows * strides.symbols.shape[1] + argmax[rows, filter_idx]
        grad_embeddings = np.zeros_like(self.embeddings)
        grad_filters = []
        for offset, taps in enumerate(np.split(self.filters, WIDTH)):
            bins = strides.symbols.take(positions + offset) * FILTERS + filter_idx
            grad_by_symbol = np.bincount(
                bins.ravel(), grad_chunks.ravel(), SYMBOLS * FILTERS
            ).reshape(SYMBOLS, FILTERS)
            grad_embeddings += grad_by_symbol @ taps.T
            grad_filters.append(self.embeddings.T @ grad_by_symbol)
        return ByteNetwork(
            grad_embeddings,
            np.vstack(grad_filters),
            chunk_max.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(
        self, symbols: np.ndarray, argmax: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each filter's maximum response per stride. If given, `argmax` is filled with their positions."""
        stride_max = np.full((len(symbols), FILTERS), -np.inf, self.filters.dtype)
        for start in range(0, len(symbols), STRIDES_PER_BLOCK):
            block = slice(start, start + STRIDES_PER_BLOCK)
            block_max = stride_max[block]
            embedded = self.embeddings.take(symbols[block], axis=0).reshape(
                len(block_max), -1
            )
            for pos in range(STRIDE):
                responses = (
                    embedded[:, pos * EMBEDDING : (pos + WIDTH) * EMBEDDING]
                    @ self.filters
                )
                if argmax is not None:
                    np.maximum(
                        argmax[block],
                        (responses > block_max).view(np.int8) * np.int8(pos),
                        out=argmax[block],
                    )
                np.maximum(block_max, responses, out=block_max)
        return stride_max

    def _combine(
        self, strides: Strides, stride_max: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the maxima and hidden activations per chunk, and the pooled features and probability per text."""
        chunk_max = np.maximum(stride_max, stride_max[strides.following])
        activations = np.maximum(chunk_max @ self.hidden + self.hidden_bias, 0)
        means = np.add.reduceat(activations, strides.firsts) / strides.counts[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(activations, strides.firsts)])
        return (
            chunk_max,
            activations,
            pooled,
            0.5 + 0.5 * np.tanh((pooled @ self.output + self.output_bias) / 2),
        )


def fit_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> ByteNetwork:
    """Train with Adam (Kingma and Ba, 2015) using class-balanced sampling.

    Oversampling speeds up learning of the minority class; the output bias is corrected to the true prior at the end.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not len(texts):
        return network
    class_counts = np.bincount(labels, minlength=2)
    inv_freq = 1 / class_counts[labels]
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, batch in enumerate(
        rng.choice(len(texts), (steps, batch_size), p=inv_freq / inv_freq.sum()),
        start=1,
    ):
        gradients = network.gradients([texts[row] for row in batch], labels[batch])
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for weights, gradient, (mean, mean_square) in zip(network, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            weights -= (
                step_size
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-6)
            )
    network.output_bias[0] += np.log((class_counts[1] + 1) / (class_counts[0] + 1))
    return network

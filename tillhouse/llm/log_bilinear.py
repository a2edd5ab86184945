"""A log-bilinear model for next-symbol prediction, trained by noise-contrastive estimation (NCE).

Context embeddings are linearly projected to a predicted embedding, which is scored against each
symbol's target embedding (Mnih and Teh, 2012). Id ``n_symbols`` is the start-of-sequence symbol.
"""

import numpy as np

from tillhouse.llm.logistic import probability

CONTEXT_SIZE = 2
_NOISE_SAMPLES = 8
# Examples in a group share their noise samples, so they can be scored with one matrix product.
_NOISE_GROUP_SIZE = 32
_EXAMPLES_PER_STEP = 64 * _NOISE_GROUP_SIZE


class LogBilinear:
    """A log-bilinear model whose weights are stored in one flat vector for parameter averaging."""

    def __init__(
        self, unigram: np.ndarray, dimensions: int, weights: np.ndarray
    ) -> None:
        self.unigram = unigram
        self.dimensions = dimensions
        self.weights = weights.astype(np.float32)

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that approximates the ``unigram`` distribution in every context."""
        embeddings = np.random.default_rng(seed).normal(
            0, 0.05, (2 * len(unigram) + 1, dimensions)
        )
        projection = np.tile(np.eye(dimensions), (CONTEXT_SIZE, 1))
        weights = np.concatenate(
            [embeddings.ravel(), projection.ravel(), np.log(unigram)]
        )
        return cls(unigram, dimensions, weights)

    @property
    def n_symbols(self) -> int:
        """The number of output symbols."""
        return len(self.unigram)

    @property
    def noise_odds(self) -> np.ndarray:
        """The noise distribution: the unigram, smoothed to sample rare symbols often enough."""
        smoothed = np.sqrt(self.unigram)
        return smoothed / smoothed.sum()

    def with_weights(self, weights: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of ``weights``."""
        return LogBilinear(self.unigram, self.dimensions, weights)

    def parts(self) -> list[np.ndarray]:
        """Return views of the context and target embeddings, projection matrix and biases."""
        matrix = self.weights[: -self.n_symbols].reshape(-1, self.dimensions)
        matrices = np.split(matrix, [self.n_symbols + 1, 2 * self.n_symbols + 1])
        return [*matrices, self.weights[-self.n_symbols :]]

    def scores(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each symbol given its context."""
        _, target_emb, _, biases = self.parts()
        similarity = np.einsum(
            "nd,nd->n", self._predict(contexts), target_emb.take(symbols, axis=0)
        )
        return similarity + biases[symbols]

    def log_normalisers(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's log-sum-exp, to subtract from :meth:`scores` for normalisation."""
        _, target_emb, _, biases = self.parts()
        logits = self._predict(contexts) @ target_emb.T + biases
        max_logits = logits.max(axis=1)
        return max_logits + np.log(np.exp(logits - max_logits[:, None]).sum(axis=1))

    def contrastive_gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood (observed symbols versus noise samples).

        Each row of ``noise`` is sampled from ``noise_odds`` and shared by an equal-sized group of
        consecutive examples.
        """
        context_emb, target_emb, projection, biases = self.parts()
        logit_offsets = biases - np.log(
            noise.shape[1] * self.noise_odds, dtype=np.float32
        )
        embedded = context_emb.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = embedded @ projection
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        pos_emb = target_emb.take(symbols, axis=0)
        neg_emb = target_emb.take(noise, axis=0)
        pos_grad = probability(
            -np.einsum("nd,nd->n", predicted, pos_emb) - logit_offsets[symbols]
        )[:, None]
        neg_grad = -probability(
            grouped @ neg_emb.swapaxes(1, 2) + logit_offsets[noise][:, None, :]
        )
        prediction_grad = pos_grad * pos_emb + (neg_grad @ neg_emb).reshape(
            predicted.shape
        )
        gradients = [
            _sum_by_symbol(contexts, prediction_grad @ projection.T, len(context_emb)),
            _sum_by_symbol(symbols, pos_grad * predicted, len(target_emb))
            + _sum_by_symbol(noise, neg_grad.swapaxes(1, 2) @ grouped, len(target_emb)),
            (embedded.T @ prediction_grad).ravel(),
            _sum_by_symbol(symbols, pos_grad, len(target_emb))
            + _sum_by_symbol(noise, neg_grad.sum(axis=1), len(target_emb)),
        ]
        return np.concatenate(gradients, dtype=np.float32)

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        context_emb, _, projection, _ = self.parts()
        return (
            context_emb.take(contexts, axis=0).reshape(len(contexts), -1) @ projection
        )


class AdagradTrainer:
    """Trains a task-local copy of a model with Adagrad."""

    def __init__(
        self, model: LogBilinear, learning_rate: float, seed: list[int]
    ) -> None:
        self.model = model.with_weights(model.weights)
        self.examples = 0
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(model.weights)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Train on the examples in random order, repeating a few to pad the last noise group."""
        n_groups = -(-len(symbols) // _NOISE_GROUP_SIZE)
        order = np.resize(
            self._random.permutation(len(symbols)), n_groups * _NOISE_GROUP_SIZE
        )
        noise_probs = self.model.noise_odds
        noise = self._random.choice(
            len(noise_probs), (n_groups, _NOISE_SAMPLES), p=noise_probs
        )
        for start in range(0, len(order), _EXAMPLES_PER_STEP):
            batch = order[start : start + _EXAMPLES_PER_STEP]
            batch_noise = noise[
                start // _NOISE_GROUP_SIZE : (start + len(batch)) // _NOISE_GROUP_SIZE
            ]
            gradient = self.model.contrastive_gradient(
                contexts.take(batch, 0), symbols[batch], batch_noise
            )
            self._squares += gradient * gradient
            self.model.weights += (
                self._learning_rate * gradient / np.sqrt(self._squares)
            )
        self.examples += len(symbols)


def build_contexts(
    symbols: np.ndarray, offsets: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Return the ``CONTEXT_SIZE`` symbols preceding each symbol, most recent last.

    ``offsets`` marks the start of each document, where contexts are padded with ``n_symbols``.
    """
    columns = []
    for _ in range(CONTEXT_SIZE):
        symbols = np.roll(symbols, 1)
        symbols[offsets] = n_symbols
        columns.insert(0, symbols)
    return np.stack(columns, axis=1)


def _sum_by_symbol(
    symbols: np.ndarray, vectors: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Sum the vectors by symbol (scatter-add) and return the flattened matrix."""
    width = vectors.size // symbols.size
    flat_indices = symbols.reshape(-1, 1) * np.int64(width) + np.arange(width)
    return np.bincount(flat_indices.ravel(), vectors.ravel(), n_symbols * width)

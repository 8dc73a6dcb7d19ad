"""NumPy implementation of a log-bilinear language model over integer symbol ids (Mnih and Hinton, 2007).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific matrix. A symbol's
score is the inner product of its embedding with the predicted vector, plus its log frequency, so an untrained model is
equivalent to the unigram model. The last component of the predicted vector is fixed at 1 to give each symbol a bias.

Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which discriminates the target symbol from a few
unigram noise samples and never sums over the vocabulary. Scoring is exactly normalised, using a class-factored softmax
to keep it cheap: symbol ``i`` belongs to class ``floor(sqrt(i))``. Ids are assigned in descending order of frequency,
so common symbols fall in small classes.
"""

from __future__ import annotations

import math

import numpy as np

_TOKENS_PER_STEP = 1024
_TOKENS_PER_GROUP = 32
_NOISE_SAMPLES_PER_TOKEN = 8
_SCORING_BATCH_SIZE = 2048
_INITIAL_SCALE = 0.1
_INITIAL_ACCUMULATOR = 0.1
_NUM_SQUARINGS = 6
_MIN_EXPONENT = -60


class LogBilinear:
    """Log-bilinear language model trained with NCE and AdaGrad.

    ``table`` stores all parameters as rows: context, symbol and class embeddings, followed by the position matrices.
    ``squares`` is the per-row AdaGrad accumulator of squared gradients. A context is a row of symbol ids, with
    ``n_symbols`` as the padding id for positions before the start of the text.
    """

    def __init__(
        self, frequencies: np.ndarray, context_size: int, dimensions: int, seed: int
    ) -> None:
        self.n_symbols = len(frequencies)
        self.context_size = context_size
        self._prior = frequencies / frequencies.sum()
        self._class_of = np.sqrt(np.arange(self.n_symbols)).astype(np.int16)
        self._class_prior = np.bincount(self._class_of, self._prior)
        self._symbols_at = self.n_symbols + 1
        self._classes_at = self._symbols_at + self.n_symbols
        self._class_row = self._classes_at + self._class_of.astype(int)
        self._matrices_at = self._classes_at + len(self._class_prior)
        self.table = np.zeros(
            (self._matrices_at + context_size * dimensions, dimensions), np.float32
        )
        rng = np.random.default_rng(seed)
        self.table[: self._symbols_at] = rng.normal(
            0, _INITIAL_SCALE, (self._symbols_at, dimensions)
        )
        self.table[self._matrices_at :] = np.tile(np.eye(dimensions), (context_size, 1))
        self.squares = np.full(len(self.table), _INITIAL_ACCUMULATOR, np.float32)

    def train(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train for one epoch over the shuffled tokens."""
        # Tokens in a group share noise samples. The last group is padded by repeating tokens.
        order = np.resize(
            rng.permutation(len(symbols)),
            -(-len(symbols) // _TOKENS_PER_GROUP) * _TOKENS_PER_GROUP,
        )
        noise = rng.choice(
            self.n_symbols,
            (len(order) // _TOKENS_PER_GROUP, _NOISE_SAMPLES_PER_TOKEN),
            p=self._prior,
        )
        for start in range(0, len(order), _TOKENS_PER_STEP):
            batch_indices = order[start : start + _TOKENS_PER_STEP]
            batch_noise = noise[
                start
                // _TOKENS_PER_GROUP : (start + _TOKENS_PER_STEP)
                // _TOKENS_PER_GROUP
            ]
            rows, gradient = self.gradient(
                contexts[batch_indices], symbols[batch_indices], batch_noise
            )
            self.squares[rows] += (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            step = gradient * (learning_rate / np.sqrt(self.squares[rows]))[:, None]
            self.table[rows] = self.table.take(rows, axis=0) + step

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the NCE log-likelihood as ``table`` row indices and per-row gradients.

        Each row of ``noise`` is shared by an equal-sized group of tokens. Noise is sampled from the unigram
        distribution, so the frequency terms cancel and a symbol's logit is its inner product minus ``log(n_noise)``.
        """
        table, (n_groups, n_noise) = self.table, noise.shape
        inputs, predicted = self._predict(contexts)
        grouped = predicted.reshape(n_groups, -1, table.shape[1])
        rows = []
        grads = []
        predicted_grad = np.zeros_like(predicted)
        for target_rows, noise_rows in (
            (self._symbols_at + symbols, self._symbols_at + noise),
            (self._class_row[symbols], self._class_row[noise]),
        ):
            target_vectors = table.take(target_rows, axis=0)
            noise_vectors = table.take(noise_rows, axis=0)
            target_logit_grad = (
                1
                - _nce_probability(
                    np.einsum("ij,ij->i", predicted, target_vectors), n_noise
                )[:, None]
            )
            noise_logit_grad = -_nce_probability(
                grouped @ noise_vectors.transpose(0, 2, 1), n_noise
            )
            predicted_grad += target_logit_grad * target_vectors + (
                noise_logit_grad @ noise_vectors
            ).reshape(predicted_grad.shape)
            rows += [target_rows, noise_rows]
            grads += [
                target_logit_grad * predicted,
                noise_logit_grad.transpose(0, 2, 1) @ grouped,
            ]
        predicted_grad[:, -1] = 0
        rows += [contexts, np.arange(self._matrices_at, len(table))]
        grads += [
            predicted_grad @ table[self._matrices_at :].T,
            inputs.T @ predicted_grad,
        ]
        return self._summed_by_row(
            np.concatenate(rows, axis=None), np.concatenate(grads, axis=None)
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log probability given its context, normalised over the full vocabulary."""
        classes = self._class_of[symbols]
        log_probs = np.empty(len(symbols))
        indices_by_class = np.split(
            np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))[:-1]
        )
        class_vectors = self.table[self._classes_at : self._matrices_at]
        symbol_vectors = self.table[self._symbols_at : self._classes_at]
        for class_id, token_indices in enumerate(indices_by_class):
            class_slice = slice(class_id**2, (class_id + 1) ** 2)
            for start in range(0, len(token_indices), _SCORING_BATCH_SIZE):
                batch_indices = token_indices[start : start + _SCORING_BATCH_SIZE]
                _, predicted = self._predict(contexts[batch_indices])
                log_probs[batch_indices] = _log_softmax(
                    predicted, class_vectors, self._class_prior, class_id
                ) + _log_softmax(
                    predicted,
                    symbol_vectors[class_slice],
                    self._prior[class_slice],
                    symbols[batch_indices] - class_slice.start,
                )
        return log_probs

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.table.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ self.table[self._matrices_at :]
        predicted[:, -1] = 1
        return inputs, predicted

    def _summed_by_row(
        self, rows: np.ndarray, grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_rows, width = self.table.shape
        row_mask = np.zeros(n_rows, bool)
        row_offsets = np.empty(n_rows, np.intp)
        row_mask[rows] = True
        unique_rows = np.flatnonzero(row_mask)
        row_offsets[unique_rows] = np.arange(len(unique_rows)) * width
        sums = np.bincount(
            (row_offsets[rows][:, None] + np.arange(width)).ravel(), grads
        )
        return unique_rows, sums.astype(grads.dtype).reshape(-1, width)


def _nce_probability(scores: np.ndarray, n_noise: int) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(n_noise)))


def _log_softmax(
    predicted: np.ndarray,
    vectors: np.ndarray,
    prior: np.ndarray,
    targets: np.ndarray | int,
) -> np.ndarray:
    scores = vectors @ predicted.T
    scores -= scores.max(axis=0)
    target_logits = scores[targets, np.arange(len(predicted))] + np.log(prior[targets])
    return target_logits - np.log(prior.astype(scores.dtype) @ _exp_in_place(scores))


def _exp_in_place(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(x)`` in place for ``x <= 0`` by repeatedly squaring a Pade approximant.

    The result is accurate to about five digits where it is not negligible. On ARM, NumPy vectorises basic arithmetic
    but not ``exp``, which would otherwise dominate scoring time.
    """
    np.maximum(x, _MIN_EXPONENT, out=x)
    denominator = x * x
    denominator += 12 * 4**_NUM_SQUARINGS
    x *= 6 * 2**_NUM_SQUARINGS
    denominator -= x
    x /= denominator
    x += x
    x += 1
    for _ in range(_NUM_SQUARINGS):
        x *= x
    return x

"""A log-bilinear model of unit sequences, trained with noise-contrastive estimation (NCE).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific
matrix. A unit's logit is that vector's dot product with its output embedding, plus a bias (Mnih and
Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models", 2012).

A *token* packs its unit into the low bits and its word's hash slot into the high bits. Its context
embedding is the sum of the unit and slot embeddings, which distinguishes words within a unit
without enlarging the softmax.
"""

from dataclasses import dataclass, replace

import numpy as np

from vaultloom.llm import ragged

# End-of-sequence unit, also used to left-pad each sequence.
END_TOKEN = 0

_NOISE_SAMPLES_PER_TOKEN = 3
_NOISE_TABLE = 1 << 16
_LOGITS_PER_PRODUCT = 1 << 17
_SAFE_LOG = 50


def _scatter_add_rows(
    matrix: np.ndarray, row_idx: np.ndarray, values: np.ndarray
) -> None:
    """Scatter-add the rows of ``values`` into ``matrix`` at ``row_idx``, in place.

    Viewing each pair of columns as one complex column halves the number of indexed writes.
    """
    view_dtype = (
        matrix.dtype
        if matrix.shape[1] % 2
        else np.result_type(matrix.dtype, np.complex64)
    )
    for column, updates in zip(matrix.view(view_dtype).T, values.view(view_dtype).T):
        np.add.at(column, row_idx, updates)


def _logsumexp_rows(logits: np.ndarray, exp_buffer: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-sum-exp, writing the exponentials to ``exp_buffer``.

    NCE keeps the sums near 1, so only extreme rows need the numerically stable fallback.
    """
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        log_sums = np.log(
            np.exp(logits, out=exp_buffer) @ np.ones(logits.shape[1], logits.dtype)
        )
    if len(unstable_idx := np.flatnonzero(~(np.abs(log_sums) < _SAFE_LOG))):
        log_sums[unstable_idx] = np.logaddexp.reduce(
            logits[unstable_idx], axis=1, dtype=np.float64
        )
    return log_sums


@dataclass(frozen=True)
class LogBilinear:
    """Model dimensions and parameters, stored as a flat vector so replicas can be averaged."""

    context: int
    width: int
    unigram: np.ndarray
    parameters: np.ndarray
    slots: int = 0

    @classmethod
    def initial(
        cls, unigram: np.ndarray, context: int, width: int, seed: int, slots: int = 0
    ) -> "LogBilinear":
        """Create a model that predicts ``unigram`` in any context. Probabilities must be > 0."""
        n_units = len(unigram)
        n_params = (2 * n_units + slots + context * width) * width + n_units
        model = cls(context, width, unigram, np.zeros(n_params, np.float32), slots)
        inputs, context_weights, _, bias = model.parts(model.parameters)
        inputs[:n_units] = np.random.default_rng(seed).normal(0, 0.3, (n_units, width))
        context_weights[:] = np.eye(width) / context
        bias[:] = np.log(unigram)
        return model

    @property
    def units(self) -> int:
        """Number of output units, a power of two."""
        return len(self.unigram)

    def parts(self, vector: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, context matrices, output embeddings and biases."""
        width = self.width
        sizes = [self.units + self.slots, self.context * self.width, self.units]
        inputs, context_weights, outputs, bias = np.split(
            vector, width * np.cumsum(sizes)
        )
        matrices = context_weights.reshape(-1, width, width)
        return inputs.reshape(-1, width), matrices, outputs.reshape(-1, width), bias

    def grams(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Build one n-gram per token: its context tokens followed by its unit as the target."""
        padded = np.insert(tokens, np.repeat(bounds[:-1], self.context), END_TOKEN)
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.context + 1)
        ngrams = windows[np.arange(len(tokens)) + self.context * ragged.owners(bounds)]
        ngrams[:, -1] &= self.units - 1
        return ngrams

    def _embed(self, inputs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Look up and concatenate the input embeddings of each row's tokens."""
        vectors = inputs.take(tokens & (self.units - 1), axis=0)
        if self.slots:
            vectors += inputs[self.units :].take(tokens // self.units, axis=0)
        return vectors.reshape(len(tokens), -1)

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target unit, normalised over all units."""
        inputs, context_weights, outputs, bias = self.parts(self.parameters)
        projection = context_weights.reshape(-1, self.width)
        result = np.empty(len(ngrams), np.float32)
        # Fold the bias into the output weights by appending a constant 1 to the hidden vector.
        output_weights = np.vstack([outputs.T, bias])
        batch_size = _LOGITS_PER_PRODUCT // self.units
        hidden = np.ones((batch_size, self.width + 1), output_weights.dtype)
        logit_buffer, exp_buffer = np.empty(
            (2, batch_size, self.units), output_weights.dtype
        )
        for start in range(0, len(ngrams), batch_size):
            batch = ngrams[start : start + batch_size]
            size = len(batch)
            hidden[:size, :-1] = self._embed(inputs, batch[:, :-1]) @ projection
            logits = np.matmul(hidden[:size], output_weights, out=logit_buffer[:size])
            target_logits = logits[np.arange(size), batch[:, -1]]
            result[start : start + size] = target_logits - _logsumexp_rows(
                logits, exp_buffer[:size]
            )
        return result

    def gradient(self, ngrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean NCE log likelihood of targets against ``noise`` samples.

        ``noise`` has one column per n-gram, sampled from the unigram distribution.
        """
        inputs, context_weights, outputs, bias = self.parts(self.parameters)
        contexts = ngrams[:, :-1]
        targets = ngrams[:, -1].astype(np.intp)
        projection = context_weights.reshape(-1, self.width)
        context_emb = self._embed(inputs, contexts)
        hidden = context_emb @ projection
        candidates = np.vstack([targets, noise])
        candidate_emb = outputs.take(candidates, axis=0)
        corrected_bias = (bias - np.log(len(noise) * self.unigram)).astype(np.float32)
        logits = (
            np.einsum("rnw,nw->rn", candidate_emb, hidden) + corrected_bias[candidates]
        )
        d_logits = -0.5 - 0.5 * np.tanh(logits / 2)
        d_logits[0] += 1
        d_logits /= len(ngrams)

        gradient = np.zeros_like(self.parameters)
        d_inputs, d_context_weights, d_outputs, d_bias = self.parts(gradient)
        d_bias += np.bincount(candidates.ravel(), d_logits.ravel(), self.units)
        d_hidden = np.einsum("rnw,rn->nw", candidate_emb, d_logits)
        d_candidate_emb = np.einsum("rn,nw->rnw", d_logits, hidden, out=candidate_emb)
        _scatter_add_rows(
            d_outputs, candidates.ravel(), d_candidate_emb.reshape(-1, self.width)
        )
        d_context_weights += (context_emb.T @ d_hidden).reshape(context_weights.shape)
        d_context_emb = (d_hidden @ projection.T).reshape(-1, self.width)
        tokens = np.intp(contexts.ravel())
        _scatter_add_rows(d_inputs, tokens & (self.units - 1), d_context_emb)
        if self.slots:
            _scatter_add_rows(
                d_inputs[self.units :], tokens // self.units, d_context_emb
            )
        return gradient


class Trainer:
    """Trains a copy of a model with the Adam optimizer."""

    def __init__(self, model: LogBilinear, learning_rate: float, seed: list[int]):
        self.model = replace(model, parameters=model.parameters.copy())
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._steps = 0
        self._mean, self._square = np.zeros((2, len(model.parameters)), np.float32)
        quantiles = (np.arange(_NOISE_TABLE) + 0.5) / _NOISE_TABLE
        self._noise = np.searchsorted(np.cumsum(model.unigram), quantiles).astype(
            np.uint16
        )

    def learn(self, ngrams: np.ndarray, batch_size: int) -> None:
        """Train for one epoch over shuffled mini-batches of about ``batch_size`` n-grams."""
        order = self._random.permutation(len(ngrams))
        for batch_idx in np.array_split(order, max(1, len(order) // batch_size)):
            noise_idx = self._random.integers(
                _NOISE_TABLE, size=(_NOISE_SAMPLES_PER_TOKEN, len(batch_idx))
            )
            self._step(
                self.model.gradient(
                    ngrams.take(batch_idx, axis=0), self._noise[noise_idx]
                )
            )

    def _step(self, gradient: np.ndarray) -> None:
        """Apply an Adam update in place, with moments as decaying sums. Overwrites ``gradient``."""
        self._steps += 1
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        update = np.sqrt(self._square, out=gradient)
        update += 1e-7
        np.divide(self._mean, update, out=update)
        update *= self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.model.parameters[:] += update

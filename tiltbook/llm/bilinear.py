"""NumPy implementation of a log-bilinear language model (Mnih and Teh, ICML 2012).

The context token embeddings are multiplied by position-specific matrices and summed to give a
predicted embedding. A token's logit is the dot product of that prediction with its output
embedding, plus a bias.
"""

import math
from typing import NamedTuple

import numpy as np

# A minibatch is split into ``_RUNS`` groups of tokens. Each group shares its noise samples, so that
# their logits can be computed in one matrix multiplication.
_RUNS, _RUN_LENGTH, _NOISE_SAMPLES = 64, 32, 8
_BATCH_SIZE = _RUNS * _RUN_LENGTH
# Each token's learning rate is divided by (its expected count per minibatch + this damping term).
_DAMPING = 8
_MIXER_LEARNING_RATE = 0.2
_CONTEXT_BATCH_SIZE = 256


class Network(NamedTuple):
    """Model weights: input embeddings, stacked position matrices and output embeddings.

    The last column of ``outputs`` is the bias, which is added to the unigram log probability.
    """

    inputs: np.ndarray
    mixer: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(
        cls, vocab_size: int, context_size: int, embedding_dim: int, seed: int
    ) -> "Network":
        """Initialise a network that predicts the unigram distribution."""
        inputs = np.random.default_rng(seed).normal(
            0, embedding_dim**-0.5, (vocab_size, embedding_dim)
        )
        mixer = np.tile(np.eye(embedding_dim), (context_size, 1)) / math.sqrt(
            context_size
        )
        outputs = np.zeros((vocab_size, embedding_dim + 1))
        return cls(*(param.astype(np.float32) for param in (inputs, mixer, outputs)))

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_weights(self, flat_weights: np.ndarray) -> "Network":
        """Return a network of the same shape with weights copied from ``flat_weights``."""
        params = np.split(
            flat_weights.astype(np.float32),
            np.cumsum([param.size for param in self])[:-1],
        )
        return self._make(new.reshape(old.shape) for new, old in zip(params, self))

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        unigram_probs: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train in place for one epoch of noise-contrastive estimation (NCE) with unigram noise."""
        num_batches = -(-len(targets) // _BATCH_SIZE)
        batch_indices = np.resize(
            rng.permutation(len(targets)), (num_batches, _BATCH_SIZE)
        )
        noise = rng.choice(
            len(unigram_probs), (num_batches, _RUNS, _NOISE_SAMPLES), p=unigram_probs
        )
        # The last minibatch is padded with repeated examples, so scale the rate down to compensate.
        learning_rate *= len(targets) / batch_indices.size
        token_rates = (learning_rate / (_BATCH_SIZE * unigram_probs + _DAMPING)).astype(
            np.float32
        )[:, None]
        for indices, batch_noise in zip(batch_indices, noise):
            grads = self.gradient(
                contexts.take(indices, axis=0), targets[indices], batch_noise
            )
            for param, grad, step_size in zip(
                self,
                grads,
                (
                    token_rates,
                    _MIXER_LEARNING_RATE * learning_rate / _BATCH_SIZE,
                    token_rates,
                ),
            ):
                param -= np.clip(step_size * grad, -0.5, 0.5)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> "Network":
        """Compute the NCE loss gradient, contrasting each target with its group's ``noise``."""
        num_groups, num_samples = noise.shape
        context_embeddings, predicted = self._predict(contexts)
        predicted_by_group = predicted.reshape(num_groups, -1, predicted.shape[1])
        target_embeddings = self.outputs.take(targets, axis=0)
        noise_embeddings = self.outputs.take(noise, axis=0)
        grad_target_logits = (
            _data_posterior(
                np.einsum("ij,ij->i", predicted, target_embeddings), num_samples
            )[:, None]
            - 1
        )
        grad_noise_logits = _data_posterior(
            predicted_by_group @ noise_embeddings.transpose(0, 2, 1), num_samples
        )

        grad_predicted = (
            grad_target_logits * target_embeddings
            + (grad_noise_logits @ noise_embeddings).reshape(target_embeddings.shape)
        )[:, :-1]
        grad_outputs = _scatter_add_rows(
            targets, grad_target_logits * predicted, self.outputs
        )
        grad_outputs += _scatter_add_rows(
            noise,
            grad_noise_logits.transpose(0, 2, 1) @ predicted_by_group,
            self.outputs,
        )
        grad_inputs = _scatter_add_rows(
            contexts, grad_predicted @ self.mixer.T, self.inputs
        )
        return self._make(
            (grad_inputs, context_embeddings.T @ grad_predicted, grad_outputs)
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray, unigram_probs: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context.

        The exact softmax normaliser over the full vocabulary is computed once per distinct context.
        """
        shape = (len(unigram_probs),) * contexts.shape[1]
        unique_contexts, inverse_indices = np.unique(
            np.ravel_multi_index(contexts.T, shape), return_inverse=True
        )
        _, predicted = self._predict(
            np.column_stack(np.unravel_index(unique_contexts, shape))
        )
        outputs = self.outputs.copy()
        outputs[:, -1] += np.log(unigram_probs)

        log_normalisers = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), _CONTEXT_BATCH_SIZE):
            batch_slice = slice(start, start + _CONTEXT_BATCH_SIZE)
            logits = outputs @ predicted[batch_slice].T
            logits -= (max_logits := logits.max(axis=0))
            log_normalisers[batch_slice] = max_logits + np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        target_logits = np.einsum(
            "ij,ij->i",
            predicted.take(inverse_indices, axis=0),
            outputs.take(targets, axis=0),
        )
        return target_logits - log_normalisers[inverse_indices]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predictions with a bias column of ones."""
        embeddings = self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        return embeddings, np.column_stack(
            [embeddings @ self.mixer, np.ones(len(embeddings), embeddings.dtype)]
        )


def _data_posterior(logits: np.ndarray, num_samples: int) -> np.ndarray:
    """Return the posterior probability that a token came from the data rather than the noise."""
    return 0.5 + 0.5 * np.tanh((logits - math.log(num_samples)) / 2)


def _scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, like: np.ndarray
) -> np.ndarray:
    """Scatter-add ``values`` at ``row_indices`` into a zero matrix with the shape of ``like``."""
    flat_indices = row_indices.reshape(-1, 1) * like.shape[1] + np.arange(like.shape[1])
    sums = np.zeros(like.size, like.dtype)
    np.add.at(sums, flat_indices.ravel(), values.ravel())
    return sums.reshape(like.shape)

"""A small neural network that predicts a masked token from its left and right context.

The embeddings of the context window are concatenated and passed through one hidden layer. The
output is a two-level hierarchical softmax: first the token's group, then its index in that group.
"""

import math
from itertools import pairwise

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

CONTEXT_OFFSETS = (-2, -1, 1, 2)
GROUP_SIZE = 32
N_TOKENS = GROUP_SIZE * GROUP_SIZE
# Pads window positions that fall beyond either end of a text.
PAD_TOKEN_ID = N_TOKENS

_EMBEDDING, _HIDDEN = 16, 32
# The first output layer predicts the group; each of the others predicts a token within one group.
# The last hidden unit is fixed at 1, so its weights act as the output biases.
_PARAM_SHAPES = (
    (N_TOKENS + 1, _EMBEDDING),
    (len(CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
    (_HIDDEN,),
    (1 + GROUP_SIZE, GROUP_SIZE, _HIDDEN),
)
_PARAM_OFFSETS = lengths_to_offsets([math.prod(shape) for shape in _PARAM_SHAPES])


class WindowNetwork:
    """A masked-token model.

    Layer weights are views of the flat ``parameters`` array, so replicas are easy to average.
    """

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = parameters
        layers = map(
            np.reshape, np.split(parameters, _PARAM_OFFSETS[1:-1]), _PARAM_SHAPES
        )
        self.embeddings, self.mixing, self.mixing_bias, self.outputs = layers

    @staticmethod
    def untrained(token_counts: np.ndarray, seed: int) -> "WindowNetwork":
        """Initialize a network to predict the unigram distribution. Counts must be positive."""
        network = WindowNetwork(np.zeros(_PARAM_OFFSETS[-1], np.float32))
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.mixing[:] = rng.normal(
            0, len(network.mixing) ** -0.5, network.mixing.shape
        )
        counts_by_group = token_counts.reshape(GROUP_SIZE, GROUP_SIZE)
        log_counts = np.log(np.vstack([counts_by_group.sum(axis=1), counts_by_group]))
        network.outputs[..., -1] = log_counts - log_counts.max(axis=1, keepdims=True)
        return network

    def log_probabilities(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token, given its row of ``windows``."""
        order = _argsort_by_group(tokens)
        tokens = tokens[order]
        *_, exp_logits = self._forward(
            windows.take(order, axis=0), _get_layer_slices(tokens)
        )
        probabilities = exp_logits.take(_get_target_indices(tokens)) / exp_logits.sum(
            axis=1
        )
        log_probs = np.empty(len(tokens))
        log_probs[order] = np.log(np.maximum(probabilities, 1e-30)).sum(axis=0)
        return log_probs

    def gradient(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, laid out like ``parameters``."""
        order = _argsort_by_group(tokens)
        windows = windows.take(order, axis=0)
        tokens = tokens[order]
        layer_slices = _get_layer_slices(tokens)
        inputs, hidden, errors = self._forward(windows, layer_slices)
        errors *= 1 / errors.sum(axis=1, keepdims=True)
        errors.reshape(-1)[_get_target_indices(tokens)] -= 1
        grads = WindowNetwork(np.zeros_like(self.parameters))
        level_grads = np.empty((2, *hidden.shape), hidden.dtype)
        for level, layer, rows in layer_slices:
            error = errors[level, :, rows]
            np.matmul(error, hidden[rows], out=grads.outputs[layer])
            np.matmul(error.T, self.outputs[layer], out=level_grads[level, rows])
        hidden_grad = np.add(*level_grads, out=level_grads[0])
        hidden_grad *= hidden > 0
        hidden_grad[:, -1] = 0
        grads.mixing[:], grads.mixing_bias[:] = inputs.T @ hidden_grad, hidden_grad.sum(
            axis=0
        )
        input_grad = (self.mixing @ hidden_grad.T).reshape(
            len(CONTEXT_OFFSETS), _EMBEDDING, -1
        )
        context_ids = windows.T.ravel().astype(np.intp)
        for dim in range(_EMBEDDING):
            grads.embeddings[:, dim] = np.bincount(
                context_ids, input_grad[:, dim].ravel(), N_TOKENS + 1
            )
        return grads.parameters / len(tokens)

    def _forward(
        self, windows: np.ndarray, layer_slices: list[tuple]
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations and exponentiated logits (level, class, token)."""
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = inputs @ self.mixing
        hidden += self.mixing_bias
        np.maximum(hidden, 0, out=hidden)
        hidden[:, -1] = 1
        logits = np.empty((2, GROUP_SIZE, len(windows)), hidden.dtype)
        for level, layer, rows in layer_slices:
            np.matmul(self.outputs[layer], hidden[rows].T, out=logits[level, :, rows])
        logits -= logits.max(axis=1, keepdims=True)
        return inputs, hidden, np.exp(logits, out=logits)


def _argsort_by_group(tokens: np.ndarray) -> np.ndarray:
    return np.argsort((tokens // GROUP_SIZE).astype(np.uint8), kind="stable")


def _get_layer_slices(tokens: np.ndarray) -> list[tuple[int, int, slice]]:
    """Return (level, layer, token slice) per active output layer, for tokens sorted by group."""
    offsets = lengths_to_offsets(np.bincount(tokens // GROUP_SIZE)).tolist()
    groups = [
        (1, 1 + group_id, slice(*bounds))
        for group_id, bounds in enumerate(pairwise(offsets))
    ]
    return [
        (0, 0, slice(None)),
        *(layer for layer in groups if layer[2].start < layer[2].stop),
    ]


def _get_target_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the indices of both levels' target classes in the flattened logits."""
    groups, positions = np.divmod(tokens.astype(np.intp), GROUP_SIZE)
    return np.stack([groups, GROUP_SIZE + positions]) * len(tokens) + np.arange(
        len(tokens)
    )

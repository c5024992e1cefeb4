"""A bidirectional GRU that classifies every byte of a text.

Texts are split into windows of ``WINDOW_BYTES`` so that texts of any length can be batched, and
each window is processed in both directions. Array axes, where present, are ordered as time, gate,
direction, window and hidden unit. The gate order is *reset*, *update* and *candidate* state.
"""

from dataclasses import dataclass

import numpy as np

from tableferry.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

WINDOW_BYTES = 64
PADDING = 256

_VOCAB_SIZE = PADDING + 1
_WINDOWS_PER_BATCH = 512


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts into right-padded windows. Return one row per window and its text index."""
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = parent_indices(lengths_to_offsets(window_counts))
    remaining_bytes = lengths[text_indices] - WINDOW_BYTES * concat_ranges(
        0, window_counts
    )
    byte_windows = np.full((len(text_indices), WINDOW_BYTES), PADDING, np.int16)
    byte_windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return byte_windows, text_indices


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _to_bidirectional_inputs(byte_windows: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, with shape (time, direction, window)."""
    return np.stack(
        [byte_windows.T, byte_windows.T[::-1] + _VOCAB_SIZE], axis=1
    ).astype(np.intp, order="C")


def _concat_bidirectional_states(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward hidden states at each position."""
    combined = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
    return combined.reshape(-1, combined.shape[-1])


@dataclass
class Network:
    """GRU weights. ``inputs`` is an embedding table by gate, direction and byte, with gate biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, num_labels: int, units: int, rng: np.random.Generator) -> "Network":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.3, 3, 2 * _VOCAB_SIZE, units)
        inputs[1] += 1
        # Saturate the update gate on padding, so padding changes no state and gets no gradient.
        inputs[1, PADDING::_VOCAB_SIZE] = 50
        scale = units**-0.5
        output = sample_normal(scale, num_labels, 2 * units)
        bias = sample_normal(0, num_labels, 1)
        return cls(inputs, sample_normal(scale, 3, 2, units, units), output, bias)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        states = np.zeros((*input_ids.shape, self.inputs.shape[-1]), self.bias.dtype)
        state = np.zeros_like(states[0])
        for t, step_ids in enumerate(input_ids):
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            reset, update = _sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if cache is not None:
                cache.append((state, reset, update, candidate, hidden_proj[2]))
            state = np.add(candidate, update * (state - candidate), out=states[t])
        return states

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return softmax probabilities with shape (label, time, window)."""
        logits = self.output @ features.T + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return (exp_logits / exp_logits.sum(axis=0)).reshape(
            len(logits), WINDOW_BYTES, -1
        )

    def label_positions(self, byte_windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (window, position, label); 0 for padding."""
        probs = self._probabilities(
            _concat_bidirectional_states(
                self._states(_to_bidirectional_inputs(byte_windows))
            )
        )
        return (probs * (byte_windows.T != PADDING)).T

    def label_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return mean per-byte probabilities with shape (text, label); 0 for an empty text."""
        byte_windows, text_indices = windows(data, offsets)
        sums = np.zeros((len(offsets) - 1, len(self.output)))
        for start in range(0, len(byte_windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            np.add.at(
                sums,
                text_indices[batch],
                self.label_positions(byte_windows[batch]).sum(axis=1),
            )
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def gradients(
        self, byte_windows: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _to_bidirectional_inputs(byte_windows)
        cache = []
        features = _concat_bidirectional_states(self._states(input_ids, cache))
        d_logits = self._probabilities(features)
        d_logits[labels, :, np.arange(len(byte_windows))] -= 1
        d_logits *= (byte_windows.T != PADDING) / np.count_nonzero(
            byte_windows != PADDING
        )
        d_logits = d_logits.reshape(len(d_logits), -1)
        d_features = (d_logits.T @ self.output).reshape(
            WINDOW_BYTES, len(byte_windows), 2, -1
        )
        d_states = np.stack([d_features[:, :, 0], d_features[::-1, :, 1]], axis=1)

        d_gates = np.empty((3, *d_states.shape), d_states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_carry = 0
        for t in reversed(range(WINDOW_BYTES)):
            prev_state, reset, update, candidate, hidden_proj = cache[t]
            d_state = d_states[t] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_gates[:, t] = d_hidden_proj = np.stack([d_reset, d_update, d_candidate])
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_carry = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(axis=0)

        units = self.inputs.shape[-1]
        flat_indices = (input_ids[..., None] * units + np.arange(units)).ravel()
        d_inputs = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_gates
        ]
        d_bias = d_logits.sum(axis=1, keepdims=True)
        return [
            np.reshape(d_inputs, self.inputs.shape),
            d_recurrent,
            d_logits @ features,
            d_bias,
        ]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``units`` is the hidden size per direction."""

    units: int = 8
    steps: int = 300
    batch_windows: int = 64
    learning_rate: float = 0.05
    seed: int = 0


def train(
    byte_windows: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> Network:
    """Fit a network to windows and their zero-based labels using Adam with learning rate decay."""
    rng = np.random.default_rng(config.seed)
    network = Network.random(labels.max() + 1, config.units, rng)
    moments = [np.zeros((2, *weights.shape)) for weights in network.weights]
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(byte_windows), size=config.batch_windows)
        gradients = network.gradients(byte_windows[batch], labels[batch])
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        lr = config.learning_rate * min(1, 2 * (1 - (step - 1) / config.steps))
        for weights, gradient, (mean, mean_sq) in zip(
            network.weights, gradients, moments
        ):
            clipped = gradient / max(grad_norm, 1)
            mean += 0.1 * (clipped - mean)
            mean_sq += 0.01 * (clipped**2 - mean_sq)
            weights -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6)
            )
    return network

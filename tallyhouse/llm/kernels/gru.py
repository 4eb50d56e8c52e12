"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Inputs are byte windows of shape (position, window), padded with ``PAD``. The input weights for
``PAD`` stay zero, so a zero hidden state remains zero and padding never changes a label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAD = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class ByteTagger:
    """GRU weights. Gates are ordered update, reset, candidate; their biases are in ``inputs``."""

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label

    @classmethod
    def random(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteTagger:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.5, 2, 3, PAD + 1, hidden_size)
        inputs[:, :, PAD] = 0
        recurrent = sample_normal(hidden_size**-0.5, 2, 3, hidden_size, hidden_size)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.1, 2, num_labels, hidden_size),
            sample_normal(0, num_labels),
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape (position, label, window)."""
        states = [
            self._states(direction, windows[order])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._softmax(states)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteTagger:
        """Compute the gradient of the mean per-byte cross-entropy, given one label per window."""
        caches: list[list] = [[], []]
        states = [
            self._states(direction, windows[order], caches[direction])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        grad_logits = self._softmax(states)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = windows != PAD
        grad_logits *= (valid_mask / valid_mask.sum())[:, None, :]

        gradient = ByteTagger(*map(np.zeros_like, self.weights))
        gradient.bias[:] = grad_logits.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            gradient.outputs[direction] = (grad_logits @ states[direction]).sum(axis=0)
            grad_outputs = grad_logits.transpose(0, 2, 1) @ self.outputs[direction]
            self._back_through_time(
                direction,
                windows[order],
                caches[direction],
                grad_outputs[order],
                gradient,
            )
        return gradient

    def _states(
        self, direction: int, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty((*windows.shape, inputs.shape[-1]), inputs.dtype)
        prev_state = np.zeros(states.shape[1:], inputs.dtype)
        for symbols, state in zip(windows, states):
            gates = inputs.take(symbols, axis=1, mode="clip")
            hidden_proj = prev_state @ recurrent
            update, reset, candidate = gates
            gates[:2] += hidden_proj[:2]
            _sigmoid(gates[:2])
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=state)
            state *= update
            state += candidate
            if cache is not None:
                cache.append((prev_state, gates, hidden_proj[2]))
            prev_state = state
        return states

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        scores = self.outputs[0] @ states[0].transpose(0, 2, 1)
        scores += self.outputs[1] @ states[1].transpose(0, 2, 1)
        scores += self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _back_through_time(
        self,
        direction: int,
        windows: np.ndarray,
        cache: list,
        grad_outputs: np.ndarray,
        gradient: ByteTagger,
    ) -> None:
        transposed = np.ascontiguousarray(self.recurrent[direction].transpose(0, 2, 1))
        grad_inputs = np.empty((3, *grad_outputs.shape), grad_outputs.dtype)
        grad_next = np.zeros_like(grad_outputs[0])
        for position in reversed(range(len(windows))):
            prev_state, (update, reset, candidate), hidden_proj = cache[position]
            grad_state = grad_next + grad_outputs[position]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_inputs[:, position] = grad_update, grad_reset, grad_candidate
            grad_hidden_proj = np.stack(
                (grad_update, grad_reset, grad_candidate * reset)
            )
            gradient.recurrent[direction] += prev_state.T @ grad_hidden_proj
            grad_next = grad_state * update + (grad_hidden_proj @ transposed).sum(
                axis=0
            )
        symbols = np.setdiff1d(windows, [PAD])
        one_hot = (symbols[:, None] == windows.ravel()).astype(grad_next.dtype)
        gradient.inputs[direction][:, symbols] = one_hot @ grad_inputs.reshape(
            3, windows.size, -1
        )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 96,
) -> ByteTagger:
    """Train a tagger with Adam, sampling batches so the labels 0, 1, ... are equally likely."""
    rng = np.random.default_rng(0)
    label_counts = np.bincount(labels)
    tagger = ByteTagger.random(len(label_counts), hidden_size, rng)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in tagger.weights
    ]
    batches = rng.choice(
        len(labels),
        (steps, batch_size),
        p=1 / (len(label_counts) * label_counts[labels]),
    )
    for step, batch in enumerate(batches, start=1):
        learning_rate = (
            0.04 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        gradient = tagger.gradient(windows[:, batch], labels[batch])
        for weight, grad, (exp_avg, exp_avg_sq) in zip(
            tagger.weights, gradient.weights, moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weight -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-7)
    return tagger


def _sigmoid(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5

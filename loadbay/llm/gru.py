"""A bidirectional GRU that classifies every byte of a window, with training and inference in NumPy.

Each window is a column in a matrix of token IDs, so every time step is vectorized across the batch.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256
VOCAB_SIZE = 257
KEEP, RESET, PROPOSAL = range(3)

# Saturates the update gate (KEEP), so padding leaves the hidden state unchanged and receives no gradient.
PAD_GATE_BIAS = 1000.0

LEARNING_RATE = 0.04
ADAM_DECAYS = (0.9, 0.99)
MAX_GRADIENT_NORM = 1.0


class ByteGru(NamedTuple):
    """Model weights. ``inputs`` holds the token embeddings for each gate: forward direction first, then backward."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.1, 3, 2 * VOCAB_SIZE, hidden_size)
        inputs[KEEP] += np.linspace(-1, 3, hidden_size, dtype=np.float32)
        inputs[KEEP, [PAD, VOCAB_SIZE + PAD]] = PAD_GATE_BIAS
        scale = hidden_size**-0.5
        return cls(
            inputs,
            sample_normal(scale, 3, 2, hidden_size, hidden_size),
            sample_normal(scale, 2, num_classes, hidden_size),
            sample_normal(0, num_classes),
        )

    def label(self, token_ids: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by class, position and window. They are zero at padded positions."""
        return self._probabilities(
            self._states(_stack_bidirectional(token_ids)), token_ids
        )

    def gradients(self, token_ids: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Backpropagate the mean cross-entropy through time, using each window's label for all of its positions."""
        bidirectional_ids = _stack_bidirectional(token_ids)
        cache = []
        states = self._states(bidirectional_ids, cache)
        non_pad_mask = token_ids != PAD
        d_logits = self._probabilities(states, token_ids)
        d_logits[labels, :, np.arange(len(labels))] -= non_pad_mask.T
        d_logits /= non_pad_mask.sum()
        d_output_proj = np.stack([d_logits, d_logits[:, ::-1]]).transpose(2, 0, 1, 3)
        d_states = d_output_proj.swapaxes(2, 3) @ self.outputs

        d_gates = np.empty((len(cache), *cache[0][0].shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(cache))):
            (update, reset, candidate), candidate_hidden_proj = cache[step]
            prev_state, d_gate = states[step], d_gates[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update)
            d_gate[KEEP] = d_candidate * update * (prev_state - candidate)
            d_gate[PROPOSAL] = d_candidate * (1 - candidate * candidate)
            d_gate[RESET] = (
                d_gate[PROPOSAL] * candidate_hidden_proj * reset * (1 - reset)
            )
            d_hidden_proj = d_gate.copy()
            d_hidden_proj[PROPOSAL] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_indices = (
            bidirectional_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_inputs = [
            np.bincount(flat_indices, d_gates[:, gate].ravel(), self.inputs[gate].size)
            for gate in range(3)
        ]
        return ByteGru(
            np.reshape(d_inputs, self.inputs.shape).astype(states.dtype),
            d_recurrent,
            (d_output_proj @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(1, 2)),
        )

    def _states(
        self, bidirectional_ids: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return hidden states indexed by step, direction and window, starting with the initial zero state.

        If ``cache`` is given, each step's activations are appended to it for the backward pass.
        """
        num_steps, _, batch_size = bidirectional_ids.shape
        states = np.zeros(
            (num_steps + 1, 2, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        for step in range(num_steps):
            prev_state = states[step]
            next_state = states[step + 1]
            gates = self.inputs.take(bidirectional_ids[step], axis=1, mode="clip")
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates = gates[:PROPOSAL]
            candidate = gates[PROPOSAL]
            sigmoid_gates += hidden_proj[:PROPOSAL]
            _sigmoid_in_place(sigmoid_gates)
            candidate += gates[RESET] * hidden_proj[PROPOSAL]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= gates[KEEP]
            next_state += candidate
            if cache is not None:
                cache.append((gates, hidden_proj[PROPOSAL]))
        return states

    def _probabilities(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        output_proj = self.outputs @ states[1:].swapaxes(2, 3)
        logits = output_proj[:, 0] + output_proj[::-1, 1] + self.bias[:, None]
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs *= ((token_ids != PAD) / probs.sum(axis=1))[:, None]
        return probs.swapaxes(0, 1)


def train(
    model: ByteGru, batches: Iterable[tuple[np.ndarray, np.ndarray]], num_steps: int
) -> None:
    """Train the model in place using Adam, with gradient clipping and a learning rate that decays to zero."""
    beta1, beta2 = ADAM_DECAYS
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step, (token_ids, labels) in zip(range(1, num_steps + 1), batches):
        gradients = model.gradients(token_ids, labels)
        gradient_norm = float(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        step_size = (
            LEARNING_RATE
            * min(1, 2 * (1 - step / (num_steps + 1)))
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            gradient /= max(1, gradient_norm / MAX_GRADIENT_NORM)
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


def _stack_bidirectional(token_ids: np.ndarray) -> np.ndarray:
    return np.stack([token_ids, token_ids[::-1] + VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5

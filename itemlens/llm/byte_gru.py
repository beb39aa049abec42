"""A bidirectional gated recurrent unit (GRU) network for per-byte classification (Cho et al., 2014).

Equal-length sequences are processed in batches, so each time step takes only a few array operations.
Array axes are named gate (update, reset, candidate), direction, time, batch and unit.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads sequences to equal length. Its update gate is closed, so it leaves the hidden state unchanged.
PADDING = 256
_NUM_SYMBOLS = 257
_CLOSED_GATE_LOGIT = -40.0


class ByteGru(NamedTuple):
    """The network's weights. Gradients use the same structure."""

    inputs: np.ndarray  # gate, symbol (both directions), unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label

    @classmethod
    def random(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialise random weights, biasing the update gate to retain state over several bytes."""
        inputs = rng.normal(0, 0.3, (3, 2 * _NUM_SYMBOLS, hidden_size))
        inputs[0] -= 1
        inputs[0, PADDING::_NUM_SYMBOLS] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities (label, time, batch) for ``symbols`` (time, batch)."""
        return self._softmax(self._states(_bidirectional_indices(symbols)))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Backpropagate the mean per-byte cross-entropy through time, given one label per sequence."""
        input_ids = _bidirectional_indices(symbols)
        cache = []
        states = self._states(input_ids, cache)
        grad_logits = self._softmax(states)
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        is_text = symbols != PADDING
        grad_logits *= is_text / max(is_text.sum(), 1)
        grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).transpose(
            0, 2, 3, 1
        )
        grad_from_outputs = grad_by_direction @ self.outputs[:, None]

        grad_inputs = np.empty((3, *input_ids.shape, states.shape[-1]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(-1, -2))
        for step in reversed(range(len(input_ids))):
            (update, reset, candidate), gated_hidden = cache[step]
            prev_state = states[:, step]
            grad_gates = grad_inputs[:, step]
            grad_state = grad_state + grad_from_outputs[:, step]
            grad_gates[2] = grad_state * update * (1 - candidate * candidate)
            grad_gates[1] = grad_gates[2] * gated_hidden * (1 - reset)
            grad_state *= 1 - update
            grad_gates[0] = grad_state * update * (candidate - prev_state)
            grad_projections = grad_gates.copy()
            grad_projections[2] *= reset
            grad_recurrent += prev_state.swapaxes(-1, -2) @ grad_projections
            grad_state += (grad_projections @ recurrent_transposed).sum(0)

        flat_indices = (
            input_ids[..., None] * states.shape[-1] + np.arange(states.shape[-1])
        ).ravel()
        grad_table = np.stack(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in grad_inputs
            ]
        )
        grad_outputs = (grad_by_direction.swapaxes(-1, -2) @ states[:, 1:]).sum(1)
        return ByteGru(
            grad_table.reshape(self.inputs.shape),
            grad_recurrent,
            grad_outputs,
            grad_logits.sum((1, 2)),
        )

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute hidden states (direction, time + 1, batch, unit), with each direction in its processing order."""
        num_steps, _, batch_size = input_ids.shape
        states = np.zeros(
            (2, num_steps + 1, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        gates, projections = np.empty((2, 3, *states[:, 0].shape), states.dtype)
        sigmoid_gates, (update, reset, candidate), gated_hidden = (
            gates[:2],
            gates,
            projections[2],
        )
        # Use sigmoid(x) = (1 + tanh(x / 2)) / 2 because tanh is much faster.
        scales = np.array([0.5, 0.5, 1], states.dtype)
        inputs = self.inputs * scales[:, None, None]
        recurrent = self.recurrent * scales[:, None, None, None]
        for step in range(num_steps):
            prev_state = states[:, step]
            inputs.take(input_ids[step], axis=1, out=gates, mode="clip")
            np.matmul(prev_state, recurrent, out=projections)
            sigmoid_gates += projections[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            gated_hidden *= reset
            candidate += gated_hidden
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((gates.copy(), gated_hidden.copy()))
            candidate -= prev_state
            candidate *= update
            np.add(prev_state, candidate, out=states[:, step + 1])
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        forward, backward = self.outputs[:, None] @ states[:, 1:].swapaxes(-1, -2)
        scores = np.ascontiguousarray((forward + backward[::-1]).swapaxes(0, 1))
        scores += self.bias[:, None, None]
        scores -= scores.max(0)
        np.exp(scores, out=scores)
        scores /= scores.sum(0)
        return scores


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return input table indices (time, direction, batch) for the forward and reversed sequences."""
    symbols = symbols.astype(np.intp)
    return np.stack([symbols, symbols[::-1] + _NUM_SYMBOLS], axis=1)


def train(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train ``network`` in place, with one Adam step per batch of symbols and labels."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        gradients = network.gradients(*batch)
        clip_divisor = max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(gradient / clip_divisor) - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )

"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Each window is one column of a matrix of byte values, padded with `PAD`.
"""

from dataclasses import dataclass

import numpy as np

PAD = 256


@dataclass(frozen=True)
class ByteGru:
    """GRU weights. Axis 0 is the direction, except in `bias`. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls,
        hidden: int,
        classes: int,
        random: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        """Initialise a network with small random weights."""
        inputs = random.normal(0, 0.3, (2, 3, PAD + 1, hidden))
        # Padding forces the update gate to zero, so it leaves the hidden state unchanged and gets no gradient.
        inputs[:, 0, PAD] = -1e4
        recurrent = random.normal(0, 0.5 / hidden**0.5, (2, 3, hidden, hidden))
        outputs = random.normal(0, 0.5 / hidden**0.5, (2, classes, hidden))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros(classes))
            )
        )

    def weights(self) -> tuple[np.ndarray, ...]:
        """Return all weight arrays in field order."""
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (class, position, window)."""
        return self._classify(
            [self._states(0, windows), self._states(1, windows[::-1])]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean per-byte cross-entropy, given one label per window."""
        caches = [], []
        states = [
            self._states(0, windows, caches[0]),
            self._states(1, windows[::-1], caches[1]),
        ]
        grad_logits = self._classify(states)
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        valid_mask = windows != PAD
        grad_logits *= valid_mask
        grad_logits /= valid_mask.sum()

        grads_by_direction = [
            self._back_through_time(0, windows, states[0], caches[0], grad_logits),
            self._back_through_time(
                1, windows[::-1], states[1], caches[1], grad_logits[:, ::-1]
            ),
        ]
        return (*map(np.stack, zip(*grads_by_direction)), grad_logits.sum(axis=(1, 2)))

    def _states(
        self, direction: int, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the initial zero state and the hidden state after each byte, appending activations to `cache`."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty(
            (len(windows) + 1, windows.shape[1], inputs.shape[-1]), inputs.dtype
        )
        states[0] = 0
        for byte, state, next_state in zip(windows, states, states[1:]):
            gates = inputs.take(byte, axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            # Compute sigmoid(2x) in place as (tanh(x) + 1) / 2.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[0]
            next_state += state
            if cache is not None:
                cache.append((*gates, hidden_proj[2]))
        return states

    def _classify(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (
            np.tensordot(weights, hidden_states[1:], (1, 2))
            for weights, hidden_states in zip(self.outputs, states)
        )
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        logits -= logits.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs /= probs.sum(axis=0)
        return probs

    def _back_through_time(
        self,
        direction: int,
        windows: np.ndarray,
        states: np.ndarray,
        cache: list,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grad_output = np.tensordot(grad_logits, self.outputs[direction], (0, 0))
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        grad_input_proj, grad_hidden_proj = np.empty(
            (2, 3, *grad_output.shape), states.dtype
        )
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            update, reset, candidate, hidden_proj = cache[step]
            grad_state = grad_state + grad_output[step]
            grad_candidate = grad_state * update
            grad_input_proj[2, step] = grad_candidate * (1 - candidate**2)
            grad_hidden_proj[2, step] = grad_input_proj[2, step] * reset
            grad_hidden_proj[1, step] = (
                grad_hidden_proj[2, step] * hidden_proj * 2 * (1 - reset)
            )
            grad_hidden_proj[0, step] = (
                grad_candidate * (candidate - states[step]) * 2 * (1 - update)
            )
            grad_state = (
                grad_state
                - grad_candidate
                + (grad_hidden_proj[:, step] @ recurrent_transposed).sum(axis=0)
            )
        grad_input_proj[:2] = grad_hidden_proj[:2]

        one_hot = np.eye(PAD + 1, dtype=states.dtype)[windows.ravel()]
        flat_shape = (3, windows.size, -1)
        return (
            one_hot.T @ grad_input_proj.reshape(flat_shape),
            states[:-1].reshape(flat_shape[1:]).T
            @ grad_hidden_proj.reshape(flat_shape),
            np.tensordot(grad_logits, states[1:], ((1, 2), (0, 1))),
        )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden: int,
    steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> ByteGru:
    """Train a network on class-balanced mini-batches using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = ByteGru.initial(hidden, len(class_counts), rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network.weights()] for _ in range(2)
    )
    batches = rng.choice(
        len(labels), (steps, batch_size), p=1 / class_counts[labels] / len(class_counts)
    )
    for step, batch_indices in enumerate(batches, 1):
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[:, batch_indices], labels[batch_indices])
        for weights, gradient, first_moment, second_moment in zip(
            network.weights(), gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network

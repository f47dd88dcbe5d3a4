"""A NumPy GRU language model for next-symbol prediction inside Spark tasks.

The GRU cell follows Cho et al. (2014). The output layer is a hierarchical softmax as in Goodman,
"Classes for Fast Maximum Entropy Training" (2001): one softmax predicts the class and another the
symbol within it, which needs 2 sqrt(V) logits instead of V. Array layout is (features, batch).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from packlane.llm import ragged

# Marks the end of a document. As an input, it resets the hidden state and starts the next one.
EOS_SYMBOL = 0

BPTT_STEPS = 16

_MAX_BATCH_SIZE = 512
_MIN_STEPS = 64
_STATES_PER_SOFTMAX = 4096


@dataclass
class Network:
    """GRU model weights. Symbol s has index ``s % class_size`` in class ``s // class_size``."""

    embedding: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    member_weights: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, hidden: int, seed: int) -> Network:
        """Initialize a network to predict the unigram ``frequencies`` (one row per class)."""
        n_classes, class_size = frequencies.shape
        normal = np.random.default_rng(seed).normal
        weights = (
            normal(0, 0.3, (frequencies.size, hidden)),
            normal(0, hidden**-0.5, (3 * hidden, hidden)),
            normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
            # Initialize the update gate biases for time scales from about 20 symbols down to 1.
            np.concatenate([np.linspace(-1.5, 1, hidden), np.zeros(2 * hidden)])[
                :, None
            ],
            np.zeros((n_classes, hidden)),
            np.log(frequencies.sum(axis=1, keepdims=True) / frequencies.sum()),
            np.zeros((n_classes, class_size, hidden)),
            np.log(frequencies / frequencies.sum(axis=1, keepdims=True))[:, :, None],
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def flat(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.arrays()])

    def with_weights(self, weights: np.ndarray) -> Network:
        """Return a network of the same shape, backed by views of the flat ``weights`` array."""
        parts = np.split(
            weights, np.cumsum([values.size for values in self.arrays()])[:-1]
        )
        return Network(
            *(part.reshape(param.shape) for part, param in zip(parts, self.arrays()))
        )

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.embedding.shape[1], batch_size), self.embedding.dtype)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each document's log-likelihood (base e), carrying its hidden state throughout.

        Documents are batched longest first, so the active ones are always a prefix of the batch.
        """
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths)]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        input_proj = self.embedding @ self.input_weights.T + self.gate_bias.T
        inputs = np.roll(symbols, 1)
        state = self.blank_state(len(lengths))
        log_probs = np.empty(len(symbols))
        positions, states, n_buffered = [], [], 0
        for t, batch_size in enumerate(batch_sizes.tolist()):
            idx = starts[:batch_size] + t
            state = self._step(
                input_proj.take(inputs.take(idx), axis=0).T, state[:, :batch_size]
            )[0]
            positions.append(idx)
            states.append(state.T)
            n_buffered += batch_size
            if n_buffered >= _STATES_PER_SOFTMAX or t + 1 == len(batch_sizes):
                idx = np.concatenate(positions)
                output = _HierarchicalSoftmax(
                    self, np.concatenate(states), symbols[idx]
                )
                log_probs[idx[output.order]] = output.log_probabilities
                positions, states, n_buffered = [], [], 0
        return ragged.row_sums(log_probs, offsets)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat gradient of the mean loss over a (time, batch) window and the next state.

        Backpropagation is truncated at the start of the window.
        """
        flat_grads = np.zeros_like(self.flat())
        grads, (hidden, batch_size) = self.with_weights(flat_grads), state.shape
        embedded = self.embedding.take(inputs, axis=0)
        state_mask = (inputs != EOS_SYMBOL).astype(state.dtype)
        states = np.empty((len(inputs), batch_size, hidden), state.dtype)
        cache = []
        for t, vectors in enumerate(embedded):
            h_prev = state * state_mask[t]
            state, *activations = self._step(
                self.input_weights @ vectors.T + self.gate_bias, h_prev
            )
            states[t] = state.T
            cache.append((h_prev, *activations))

        output = _HierarchicalSoftmax(self, states.reshape(-1, hidden), targets.ravel())
        d_output = output.backward(grads).reshape(states.shape)
        d_embedded = np.empty((hidden, *inputs.shape), state.dtype)
        d_state = 0
        for t, (h_prev, gates, state_proj, h_cand) in reversed(list(enumerate(cache))):
            d_state = np.add(d_output[t].T, d_state, order="C")
            update, reset = gates[:hidden], gates[hidden:]
            d_cand = d_state * update
            d_preact = d_cand * (1 - h_cand * h_cand)
            d_proj = np.vstack(
                [d_state * (h_cand - h_prev), d_preact * state_proj, d_preact]
            )
            d_proj[: 2 * hidden] *= 2 * gates * (1 - gates)
            grads.gate_bias += d_proj.sum(axis=1, keepdims=True)
            grads.input_weights += d_proj @ embedded[t]
            d_embedded[:, t] = self.input_weights.T @ d_proj
            d_proj[2 * hidden :] *= reset
            grads.state_weights += d_proj @ h_prev.T
            d_state = (d_state - d_cand + self.state_weights.T @ d_proj) * state_mask[t]

        input_ids = inputs.ravel().astype(np.intp)
        for column, d_feature in zip(grads.embedding.T, d_embedded):
            column += np.bincount(input_ids, d_feature.ravel(), len(column))
        return flat_grads / inputs.size, state

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, update/reset gates, recurrent projection and candidate state."""
        hidden = len(state)
        state_proj = self.state_weights @ state
        gates = state_proj[: 2 * hidden]
        state_proj = state_proj[2 * hidden :]
        gates += input_proj[: 2 * hidden]
        # (1 + tanh x) / 2 equals sigmoid(2x), and can't overflow.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        h_cand = gates[hidden:] * state_proj
        h_cand += input_proj[2 * hidden :]
        np.tanh(h_cand, out=h_cand)
        return state + gates[:hidden] * (h_cand - state), gates, state_proj, h_cand


class _HierarchicalSoftmax:
    """Two-level softmax over a batch of states, which ``order`` sorts by target class."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        self._network = network
        self.order = np.argsort(targets, kind="stable")
        self._states = states.take(self.order, axis=0)
        classes, members = np.divmod(targets[self.order], network.member_bias.shape[1])
        bounds = ragged.run_offsets(classes).tolist()
        self._runs = [
            (classes[start], slice(start, end))
            for start, end in zip(bounds, bounds[1:])
        ]

        class_logits = network.class_weights @ self._states.T
        class_logits += network.class_bias
        member_logits = np.empty(
            (network.member_bias.shape[1], len(states)), states.dtype
        )
        for class_id, class_slice in self._runs:
            logits = network.member_weights[class_id] @ self._states[class_slice].T
            np.add(
                logits, network.member_bias[class_id], out=member_logits[:, class_slice]
            )

        self.log_probabilities, self._softmaxes = 0, []
        for logits, labels in ((class_logits, classes), (member_logits, members)):
            target_indices = labels.astype(np.intp) * len(states) + np.arange(
                len(states)
            )
            logits -= logits.max(axis=0)
            target_logits = logits.take(target_indices)
            exp_sums = np.exp(logits, out=logits).sum(axis=0)
            self.log_probabilities += target_logits - np.log(exp_sums)
            self._softmaxes.append((logits, exp_sums, target_indices))

    def backward(self, grads: Network) -> np.ndarray:
        """Add the output layers' gradients to ``grads`` and return the hidden state gradients."""
        for probs, exp_sums, target_indices in self._softmaxes:
            probs *= 1 / exp_sums
            probs.ravel()[target_indices] -= 1
        (d_class_logits, *_), (d_member_logits, *_) = self._softmaxes
        grads.class_weights += d_class_logits @ self._states
        grads.class_bias += d_class_logits.sum(axis=1, keepdims=True)
        d_states = d_class_logits.T @ self._network.class_weights
        for class_id, class_slice in self._runs:
            d_logits = d_member_logits[:, class_slice]
            grads.member_weights[class_id] = d_logits @ self._states[class_slice]
            grads.member_bias[class_id] = d_logits.sum(axis=1, keepdims=True)
            d_states[class_slice] += d_logits.T @ self._network.member_weights[class_id]
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return d_states.take(inverse_order, axis=0)


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float):
        self.weights = network.flat()
        self._network = network.with_weights(self.weights)
        self._rate, self._steps = learning_rate, 0
        self._mean, self._square = np.zeros_like(self.weights), np.zeros_like(
            self.weights
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over documents that each end with ``EOS_SYMBOL``.

        The symbols are split into a batch of equal-length sequences, padded at the end by wrapping
        around to the start. Each sequence's hidden state carries over between windows.
        """
        batch_size = int(
            np.clip(len(symbols) // (BPTT_STEPS * _MIN_STEPS), 8, _MAX_BATCH_SIZE)
        )
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(symbols, 1), symbols)
        )
        state = self._network.blank_state(batch_size)
        for start in range(0, len(inputs), BPTT_STEPS):
            window = slice(start, start + BPTT_STEPS)
            grads, state = self._network.gradient(
                inputs[window], targets[window], state
            )
            self._descend(grads)

    def _descend(self, grads: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (grads - self._mean)
        self._square += 0.01 * (grads * grads - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-5
        self.weights -= self._rate / (1 - 0.9**self._steps) * self._mean / denominator

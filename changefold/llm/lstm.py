"""A bidirectional LSTM in numpy that gives every step of a sequence a yes-or-no label."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_STEPS_PER_BATCH = 8192


class BiLstm(NamedTuple):
    """The first axis of each array but the last is the direction: forward, then backward.

    Gates lie side by side in the order input, forget, output, candidate.
    """

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def logits(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The log-odds of every step of each (steps, features) array, read whole."""
        results = [np.empty(0, np.float32)] * len(sequences)
        for numbers in _bucket_by_length(sequences, _STEPS_PER_BATCH):
            run = _ForwardPass(self, [sequences[number] for number in numbers])
            for lane, number in enumerate(numbers):
                results[number] = run.logits[: len(sequences[number]), lane]
        return results

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> "BiLstm":
        """The gradient of the mean log loss per step, by backpropagation through time."""
        return _ForwardPass(self, sequences).gradients(labels)


def init_bilstm(features: int, hidden: int, random: np.random.Generator) -> BiLstm:
    def drawn(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * hidden), np.float32)
    gate_bias[..., hidden : 2 * hidden] = 1
    return BiLstm(
        drawn(2, features, 4 * hidden) / 4,
        drawn(2, hidden, 4 * hidden),
        gate_bias,
        drawn(2, hidden, 1),
        np.zeros(1, np.float32),
    )


def train_bilstm(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    hidden: int = 16,
    epochs: int = 8,
    steps_per_batch: int = 1024,
    rate: float = 0.02,
    decay: float = 0.02,
) -> BiLstm:
    """Fit by Adam with weight decay and a falling rate, from a fixed seed."""
    random = np.random.default_rng(0)
    model = init_bilstm(sequences[0].shape[1], hidden, random)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    batches = list(_bucket_by_length(sequences, steps_per_batch))
    order = np.concatenate([random.permutation(len(batches)) for _ in range(epochs)])
    for done, batch in enumerate(order, start=1):
        numbers = batches[batch]
        gradients = model.gradients(
            [sequences[n] for n in numbers], [labels[n] for n in numbers]
        )
        step = rate * min(1, 2 * (1 - (done - 1) / len(order)))
        for weights, gradient, (mean, square) in zip(model, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            direction = (
                mean / (1 - 0.9**done) / (np.sqrt(square / (1 - 0.99**done)) + 1e-5)
            )
            weights -= step * (direction + decay * weights)
    return model


def _bucket_by_length(
    sequences: Sequence[np.ndarray], steps: int
) -> Iterator[list[int]]:
    """Groups of non-empty sequences that fill about ``steps`` steps once padded."""
    group = []
    for length, number in sorted(
        (len(x), n) for n, x in enumerate(sequences) if len(x)
    ):
        if group and (len(group) + 1) * length > steps:
            yield group
            group = []
        group.append(number)
    if group:
        yield group


def _pad_sequences(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Sequences side by side as (step, lane, ...), with zeros after the end of each."""
    first = sequences[0]
    result = np.zeros(
        (max(map(len, sequences)), len(sequences), *first.shape[1:]), first.dtype
    )
    for lane, sequence in enumerate(sequences):
        result[: len(sequence), lane] = sequence
    return result


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class _ForwardPass:
    """One forward pass. Arrays are (direction, step, lane, ...), in each direction's order."""

    def __init__(self, model: BiLstm, sequences: Sequence[np.ndarray]):
        x = _pad_sequences(sequences)
        steps, lanes, features = x.shape
        hidden = model.state_weights.shape[1]
        step = np.arange(steps)[:, None]
        lengths = np.array([len(s) for s in sequences])
        self._model = model
        self._is_real = step < lengths
        self._mirror = np.where(self._is_real, lengths - 1 - step, step), np.arange(
            lanes
        )
        self._inputs = self._both_ways(x).reshape(2, -1, features)

        gates = (self._inputs @ model.input_weights + model.gate_bias).reshape(
            2, steps, lanes, -1
        )
        cells, states = np.zeros((2, 2, steps + 1, lanes, hidden), gates.dtype)
        let_in, forget, let_out, candidate = self._gates = np.split(gates, 4, axis=-1)
        for t in range(steps):
            raw = gates[:, t] + states[:, t] @ model.state_weights
            gates[:, t] = _sigmoid(raw)
            candidate[:, t] = np.tanh(raw[..., -hidden:])
            cells[:, t + 1] = (
                forget[:, t] * cells[:, t] + let_in[:, t] * candidate[:, t]
            )
            states[:, t + 1] = let_out[:, t] * np.tanh(cells[:, t + 1])
        self._cells, self._states = cells, states
        forward, backward = (states[:, 1:] @ model.output_weights[:, None])[..., 0]
        self.logits = forward + backward[self._mirror] + model.output_bias

    def gradients(self, labels: Sequence[np.ndarray]) -> BiLstm:
        model = self._model
        cells = self._cells
        states = self._states
        let_in, forget, let_out, candidate = self._gates
        errors = (_sigmoid(self.logits) - _pad_sequences(labels)) * self._is_real
        errors /= self._is_real.sum()
        d_logits = self._both_ways(errors)[..., None]
        d_states = d_logits * model.output_weights.mT[:, None]
        squashed = np.tanh(cells[:, 1:])
        into_cell = let_out * (1 - squashed**2)
        d_gates = np.concatenate(
            [
                candidate * let_in * (1 - let_in),
                cells[:, :-1] * forget * (1 - forget),
                squashed * let_out * (1 - let_out),
                let_in * (1 - candidate**2),
            ],
            axis=-1,
        )
        d_state = d_cell = 0
        for t in reversed(range(d_gates.shape[1])):
            d_state = d_state + d_states[:, t]
            d_cell = d_cell + d_state * into_cell[:, t]
            d_gates[:, t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=-1)
            d_state = d_gates[:, t] @ model.state_weights.mT
            d_cell = d_cell * forget[:, t]

        def rows(array: np.ndarray) -> np.ndarray:
            return array.reshape(2, -1, array.shape[-1])

        return BiLstm(
            self._inputs.mT @ rows(d_gates),
            rows(states[:, :-1]).mT @ rows(d_gates),
            rows(d_gates).sum(axis=1, keepdims=True),
            rows(states[:, 1:]).mT @ rows(d_logits),
            errors.sum().reshape(1),
        )

    def _both_ways(self, array: np.ndarray) -> np.ndarray:
        return np.stack([array, array[self._mirror]])

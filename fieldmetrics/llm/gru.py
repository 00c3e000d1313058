"""A GRU language model that predicts the next token (unit) of a text.

The cell follows Cho et al. (2014). The output is a class-factored softmax, as in Mikolov et al. (2011):
one softmax over token classes, then one over the tokens in the target's class. Text streams are batched
and processed one window at a time; the hidden state carries across windows, but gradients do not.
Arrays have one column per stream. Token 0 marks the end of a text and resets the hidden state.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

from fieldmetrics.llm.tasks import expand_ranges

END = 0

_TRAINING_STREAMS = 512
_SCORING_STREAMS = 1024
# Training reduces the number of streams if it would otherwise make fewer updates than this.
_MIN_UPDATES = 200
_SCORED_AT_ONCE = 1 << 14


class Network:
    """A GRU whose weights are views into one flat vector, for easy updates, serialization and averaging."""

    def __init__(
        self, class_bounds: np.ndarray, hidden: int, flat: np.ndarray | None = None
    ):
        self.class_bounds = class_bounds
        self.hidden = hidden
        n_units = class_bounds[-1]
        n_classes = len(class_bounds) - 1
        # Every matrix except the embedding ends in a bias column, matched by a row of ones in its input.
        shapes = [
            (hidden, n_units),
            *[
                (rows, hidden + 1)
                for rows in (3 * hidden, 3 * hidden, n_classes, n_units)
            ],
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.flat = (
            np.zeros(ends[-1], np.float32) if flat is None else flat.astype(np.float32)
        )
        views = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, ends[:-1]), shapes)
        ]
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_unit,
        ) = views
        self._class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(class_bounds)
        )

    def __reduce__(self):
        return Network, (self.class_bounds, self.hidden, self.flat)

    @classmethod
    def untrained(cls, freqs: np.ndarray, hidden: int, seed: int = 0) -> "Network":
        """Initialize a network that predicts the unigram distribution given by ``freqs``.

        Classes are contiguous token ranges with equal shares of the square-root frequencies, so the
        frequent tokens, which dominate the running time, fall into small classes.
        """
        sqrt_freqs = np.sqrt(freqs)
        labels = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs)
            * math.isqrt(len(freqs))
            // sqrt_freqs.sum()
        )
        network = cls(
            np.append(np.unique(labels, return_index=True)[1], len(freqs)), hidden
        )
        rng = np.random.default_rng(seed)
        for weights in (
            network.embedding,
            network.from_input[:, :-1],
            network.from_state[:, :-1],
        ):
            weights[:] = rng.normal(0, hidden**-0.5, weights.shape)
        # Initialize the update gate biases for time scales from a couple of steps to a few dozen.
        network.from_input[:hidden, -1] = np.linspace(0, 2, hidden)
        network.to_class[:, -1] = np.log(
            np.add.reduceat(freqs, network.class_bounds[:-1]) / freqs.sum()
        )
        network.to_unit[:, -1] = np.log(freqs / freqs.sum())
        return network

    def with_weights(self, flat: np.ndarray | None) -> "Network":
        """Return a network of the same shape with a copy of the given weights, or zeros if ``None``."""
        return Network(self.class_bounds, self.hidden, flat)

    def trained(self, units: np.ndarray, window: int, rate: float) -> "Network":
        """Return a copy trained for one epoch with Adam and truncated backpropagation through time."""
        n_streams = min(
            max(len(units) // (window * _MIN_UPDATES), 1), _TRAINING_STREAMS
        )
        padding = (0, -len(units) % n_streams)
        inputs, targets, loss_mask = (
            np.ascontiguousarray(np.pad(values, padding).reshape(n_streams, -1).T)
            for values in (np.roll(units, 1), units, np.ones(len(units), np.float32))
        )
        network = self.with_weights(self.flat)
        first_moment, second_moment = np.zeros((2, len(self.flat)), np.float32)
        state = np.zeros((self.hidden, n_streams), np.float32)
        for update, steps in enumerate(_iter_windows(len(inputs), window), 1):
            gradient, state = network.gradient(
                inputs[steps], targets[steps], loss_mask[steps], state
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = rate * math.sqrt(1 - 0.99**update) / (1 - 0.9**update)
            network.flat -= step_size * first_moment / (np.sqrt(second_moment) + 1.0)
        return network

    def log_likelihoods(self, offsets: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text. Every text must end with ``END``."""
        sizes = np.diff(offsets)
        n_streams = min(max(len(units) // sizes.max(), 1), _SCORING_STREAMS)
        stream_ids, starts = _assign_to_streams(sizes, n_streams)
        length = int((starts + sizes).max())
        flat_indices = expand_ranges(stream_ids * (length + 1) + starts + 1, sizes)
        packed = np.full((n_streams, length + 1), END, units.dtype)
        packed.ravel()[flat_indices] = units
        log_probs = np.zeros(packed.shape, np.float32)
        state = np.zeros((self.hidden, n_streams), np.float32)
        for steps in _iter_windows(length, max(_SCORED_AT_ONCE // n_streams, 1)):
            states, *_ = self._forward(packed[:, steps].T, state)
            state = states[-1, :-1]
            targets = packed[:, 1:][:, steps].T
            log_probs[:, 1:][:, steps] = (
                self._output(states, targets.ravel())[0].reshape(-1, n_streams).T
            )
        return np.add.reduceat(
            log_probs.ravel()[flat_indices], offsets[:-1], dtype=np.float64
        )

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state."""
        hidden, (length, n_streams) = self.hidden, inputs.shape
        grads = self.with_weights(None)
        states, prev_states, embedded, activations, candidates, carry_mask = (
            self._forward(inputs, state)
        )
        _, d_states = self._output(states, targets.ravel(), loss_mask.ravel(), grads)
        d_states = d_states.reshape(length, n_streams, -1).transpose(0, 2, 1)

        # Precompute each state's derivatives w.r.t. its pre-activations, so the loop only scales them.
        update_gate, reset_gate, state_proj = np.split(activations, 3, axis=1)
        d_candidate = (1 - update_gate) * (1 - candidates * candidates)
        d_stacked = np.stack(
            [
                (prev_states[:, :-1] - candidates)
                * (2 * update_gate * (1 - update_gate)),
                d_candidate * state_proj * (2 * reset_gate * (1 - reset_gate)),
                d_candidate * reset_gate,
            ],
            axis=1,
        )
        recurrent_weights_t = np.ascontiguousarray(self.from_state[:, :-1].T)
        d_hidden = np.zeros((hidden, n_streams), np.float32)
        for step in reversed(range(length)):
            d_hidden += d_states[step]
            d_stacked[step] *= d_hidden
            d_candidate[step] *= d_hidden
            d_hidden *= update_gate[step]
            d_hidden += recurrent_weights_t @ d_stacked[step].reshape(-1, n_streams)
            d_hidden *= carry_mask[step]

        d_preacts = d_stacked.reshape(length, -1, n_streams)
        grads.from_state[:] = (d_preacts @ prev_states.transpose(0, 2, 1)).sum(axis=0)
        d_stacked[:, 2] = d_candidate
        grads.from_input[:] = (d_preacts @ embedded).sum(axis=0)
        d_embedded = self.from_input[:, :-1].T @ d_preacts
        input_ids = inputs.ravel().astype(np.intp)
        for row in range(hidden):
            grads.embedding[row] = np.bincount(
                input_ids, d_embedded[:, row].ravel(), self.class_bounds[-1]
            )
        return grads.flat, states[-1, :-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hidden state after each step of a window, then the intermediates for backpropagation."""
        hidden, (length, n_streams) = self.hidden, inputs.shape
        embedded = (
            np.pad(self.embedding.T, ((0, 0), (0, 1)), constant_values=1)
            .copy()
            .take(inputs, axis=0)
        )
        input_proj = self.from_input @ embedded.transpose(0, 2, 1)
        carry_mask = (inputs != END).astype(np.float32, order="C")
        states, prev_states = np.ones((2, length, hidden + 1, n_streams), np.float32)
        activations = np.empty_like(input_proj)
        candidates = input_proj[:, 2 * hidden :]
        for step in range(length):
            prev_state = np.multiply(
                state, carry_mask[step], out=prev_states[step, :-1]
            )
            state_proj = np.matmul(
                self.from_state, prev_states[step], out=activations[step]
            )
            gates = state_proj[: 2 * hidden]
            gates += input_proj[step, : 2 * hidden]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = np.tanh(
                candidates[step] + gates[hidden:] * state_proj[2 * hidden :],
                out=candidates[step],
            )
            state = np.add(
                candidate,
                gates[:hidden] * (prev_state - candidate),
                out=states[step, :-1],
            )
        return states, prev_states, embedded, activations, candidates, carry_mask

    def _output(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray | None = None,
        grads: "Network | None" = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``grads``, fill its output layers and return state gradients too."""
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        states = states.transpose(0, 2, 1).reshape(len(targets), -1).take(order, axis=0)
        classes, targets = classes[order], targets[order]
        offsets = np.searchsorted(classes, np.arange(len(self.class_bounds))).tolist()
        class_bounds = self.class_bounds.tolist()
        layers = [("to_class", slice(None), slice(None), classes)] + [
            ("to_unit", slice(low, high), slice(start, end), targets[start:end] - low)
            for low, high, start, end in zip(
                class_bounds, class_bounds[1:], offsets, offsets[1:]
            )
            if high - low > 1 and end > start
        ]
        log_probs = np.zeros(len(targets), np.float32)
        d_states = np.zeros((len(targets), self.hidden), np.float32) if grads else None
        for name, rows, samples, labels in layers:
            weights = getattr(self, name)[rows]
            scores = weights @ states[samples].T
            scores -= scores.max(axis=0)
            target_indices = labels.astype(np.intp) * len(labels) + np.arange(
                len(labels)
            )
            target_logits = scores.ravel()[target_indices]
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            log_probs[samples] += target_logits - np.log(sum_exp)
            if grads:
                scores.ravel()[target_indices] -= sum_exp
                scores *= loss_mask[order[samples]] / sum_exp
                getattr(grads, name)[rows] = scores @ states[samples]
                d_states[samples] += scores.T @ weights[:, :-1]
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=0) if grads else None
        )


def _iter_windows(length: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def _assign_to_streams(
    sizes: np.ndarray, n_streams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign texts, longest first, to the shortest stream. Return each text's stream and start offset."""
    load_heap = [(0, stream) for stream in range(n_streams)]
    starts, stream_ids = np.empty((2, len(sizes)), np.int64)
    for index in np.argsort(-sizes, kind="stable").tolist():
        start, stream = load_heap[0]
        starts[index], stream_ids[index] = heapq.heapreplace(
            load_heap, (start + int(sizes[index]), stream)
        )
    return stream_ids, starts

"""A GRU language model (Cho et al. 2014) with a class-factored softmax (Goodman 2001), in NumPy.

The vocabulary consists of units: `RARE`, `END`, and all words in descending frequency order. The first `n_units` have
their own weights. Each remaining unit is represented in the input and output as `RARE` plus its own binary code, and
`RARE` alone is an out-of-vocabulary word. Documents are packed into lanes (the batch dimension), which are processed in
parallel, one window of time steps at a time. The hidden state carries over between windows and is reset only at the
start of a document.
"""

import heapq
import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from cohortlens.llm.batches import lengths_to_offsets
from cohortlens.llm.word_codes import NO_CODES, WordCodes

RARE, END, FIRST_WORD = 0, 1, 2

_MAX_LANES = 256
_MIN_UPDATES = 128
_TOKENS_PER_SCORING_WINDOW = 8192

# Logits are clipped to this bound, far beyond any value seen in training, so that exp() cannot overflow.
_MAX_SCORE = 40


@dataclass(frozen=True)
class Architecture:
    """Model size and training hyperparameters. Backpropagation is truncated to `window` steps.

    Each training phase uses one learner per `tokens_per_learner` tokens; beyond `max_learners`, the shards grow
    instead. A learner splits its tokens into lanes in chunks of `tokens_per_stretch`.
    """

    max_units: int = 4096
    n_classes: int = 32
    hidden: int = 16
    window: int = 16
    learning_rate: float = 0.02
    tokens_per_learner: int = 1_000_000
    max_learners: int = 8192
    tokens_per_stretch: int = 2**22

    def __post_init__(self):
        if not FIRST_WORD <= self.max_units <= 2**16 or not 2 <= self.n_classes <= 256:
            raise ValueError("a network has 2 to 65,536 units in 2 to 256 classes")


class Network:
    """A GRU with `n_units` units and `codes` for all others. Its matrices are views of one flat `weights` vector.

    The last column of an output matrix is its bias. Classes are ranges of units, with smaller classes for more
    frequent words.
    """

    def __init__(
        self,
        architecture: Architecture,
        n_units: int,
        weights: np.ndarray | None = None,
        codes: WordCodes = NO_CODES,
    ):
        self.architecture = architecture
        self.n_units = n_units
        self.codes = codes
        hidden = architecture.hidden
        cutoffs = 1 + np.ceil(
            (n_units - 1) * np.linspace(0, 1, architecture.n_classes) ** 2
        ).astype(int)
        self.class_bounds = np.unique([0, *cutoffs])
        n_classes = len(self.class_bounds) - 1
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint8), np.diff(self.class_bounds)
        )

        gate_shapes = [(3 * hidden, hidden), (3 * hidden, hidden), (3 * hidden, 1)]
        shapes = [
            (n_units, hidden),
            *gate_shapes,
            (n_classes, hidden + 1),
            (n_units, hidden + 1),
        ]
        shapes += [(codes.n_bits, hidden), (codes.n_bits, hidden + 1)]
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        matrices = [
            self.weights[start:end].reshape(shape)
            for shape, (start, end) in zip(shapes, pairwise(offsets))
        ]
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_unit,
        ) = matrices[:-2]
        self.from_bits, self.to_bits = matrices[-2:]

    @classmethod
    def initial(
        cls,
        architecture: Architecture,
        unigram_probs: np.ndarray,
        codes: WordCodes = NO_CODES,
    ) -> "Network":
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(architecture, len(unigram_probs), codes=codes)
        rng = np.random.default_rng(0)
        for matrix in (network.embedding, network.from_input, network.from_state):
            matrix[:] = rng.normal(
                0, 0.5 / math.sqrt(architecture.hidden), matrix.shape
            )
        # Spread the update gate biases so that hidden dimensions start with timescales from short to long.
        network.gate_bias[: architecture.hidden, 0] = np.linspace(
            -0.5, 1.5, architecture.hidden
        )
        class_probs = np.add.reduceat(unigram_probs, network.class_bounds[:-1])
        network.to_class[:, -1] = np.log(class_probs)
        network.to_unit[:, -1] = np.log(unigram_probs / class_probs[network.class_of])
        return network

    def with_weights(self, weights: np.ndarray) -> "Network":
        """Return a network of the same shape with the given weights."""
        return Network(self.architecture, self.n_units, weights, self.codes)

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood (natural log) of each document. Every document must end with `END`.

        Each rare word's fixed probability given `RARE` is an additional factor that the caller must apply.
        """
        lengths = np.diff(offsets)
        n_lanes = min(_MAX_LANES, len(units) // lengths.max())
        targets, doc_indices = _pack_documents_into_lanes(units, offsets, n_lanes)
        inputs = np.vstack([np.full((1, n_lanes), END, units.dtype), targets[:-1]])
        totals = np.zeros(len(lengths))
        state = self.blank_state(n_lanes)
        n_steps = _TOKENS_PER_SCORING_WINDOW // n_lanes
        for start in range(0, len(targets), n_steps):
            window = slice(start, start + n_steps)
            states = self._forward(inputs[window], state)[0]
            positions = np.flatnonzero(doc_indices[window] >= 0)
            log_probabilities, _ = self._predict(states, targets[window], positions)
            totals += np.bincount(
                doc_indices[window].ravel()[positions],
                log_probabilities[positions],
                len(totals),
            )
            state = states[-1]
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state.

        `inputs` and `targets` have shape (steps, lanes). The next call overwrites the gradient buffer.
        """
        grad = self._gradients
        hidden = self.architecture.hidden
        grad.weights[:] = 0
        states, embedded, state_masks, prev_states, state_projs, gates = self._forward(
            inputs, state
        )
        _, d_states = self._predict(states, targets, np.arange(targets.size), grad)

        update = gates[:, :hidden]
        reset = gates[:, hidden : 2 * hidden]
        candidate = gates[:, 2 * hidden :]
        candidate_deriv = (1 - update) * (1 - candidate * candidate)
        state_proj_deriv = candidate_deriv * reset
        update_deriv = 2 * (states - candidate) * (1 - update)
        reset_deriv = 2 * state_proj_deriv * (1 - reset) * state_projs[:, 2 * hidden :]
        gate_derivs = np.stack([update_deriv, reset_deriv, state_proj_deriv], axis=1)
        d_gates = gate_derivs.reshape(gates.shape)
        d_prev_state = 0
        for step in reversed(range(len(inputs))):
            d_state = d_states[step]
            d_state += d_prev_state
            gate_derivs[step] *= d_state
            d_prev_state = self.from_state.T @ d_gates[step]
            d_prev_state += d_state * update[step]
            d_prev_state *= state_masks[step]
        grad.from_state[:] = (d_gates @ prev_states.transpose(0, 2, 1)).sum(axis=0)

        np.multiply(candidate_deriv, d_states, out=d_gates[:, 2 * hidden :])
        grad.from_input[:] = (d_gates @ embedded).sum(axis=0)
        grad.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = self.from_input.T @ d_gates
        base_units, is_coded, code_ids = self._split(inputs)
        flat_indices = (
            base_units.astype(np.intp)[:, None] * hidden + np.arange(hidden)[:, None]
        )
        np.add.at(grad.embedding.ravel(), flat_indices.ravel(), d_embedded.ravel())
        grad.from_bits[:] = (
            self._read_bits(code_ids).T @ d_embedded.transpose(0, 2, 1)[is_coded]
        )
        return grad.weights, states[-1]

    def blank_state(self, n_lanes: int) -> np.ndarray:
        """Return an all-zero initial hidden state for `n_lanes` lanes."""
        return np.zeros((self.architecture.hidden, n_lanes), self.weights.dtype)

    @cached_property
    def _gradients(self) -> "Network":
        return self.with_weights(np.zeros_like(self.weights))

    def _split(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `units` with coded units replaced by `RARE`, a mask of those units, and their indices in `codes`."""
        is_coded = units >= self.n_units
        return (
            np.where(is_coded, RARE, units),
            is_coded,
            units[is_coded].astype(np.int64) - self.n_units,
        )

    def _read_bits(self, code_ids: np.ndarray) -> np.ndarray:
        """Return the codes as L2-normalized vectors, so that long codes don't dominate the embeddings."""
        return self.codes.signs(code_ids) / math.sqrt(max(self.codes.n_bits, 1))

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hidden states, of shape (steps, hidden, lanes), followed by activations for backpropagation."""
        hidden = self.architecture.hidden
        base_units, is_coded, code_ids = self._split(inputs)
        embedded = self.embedding.take(base_units, axis=0)
        embedded[is_coded] += self._read_bits(code_ids) @ self.from_bits
        gates = self.from_input @ embedded.transpose(0, 2, 1)
        gates += self.gate_bias
        state_masks = (inputs != END).astype(gates.dtype)
        state_projs = np.empty_like(gates)
        states, prev_states = np.empty((2, len(inputs), *state.shape), gates.dtype)
        for mask, prev_state, state_proj, gate, next_state in zip(
            state_masks, prev_states, state_projs, gates, states
        ):
            np.dot(
                self.from_state,
                np.multiply(state, mask, out=prev_state),
                out=state_proj,
            )
            sigmoid_gates = gate[: 2 * hidden]
            candidate = gate[2 * hidden :]
            # The update and reset gates use (1 + tanh(x)) / 2, which equals sigmoid(2x).
            sigmoid_gates += state_proj[: 2 * hidden]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[hidden:] * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=next_state)
            state *= sigmoid_gates[:hidden]
            state += candidate
        return states, embedded, state_masks, prev_states, state_projs, gates

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        positions: np.ndarray,
        grad: "Network | None" = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute log P(class) + log P(unit | class) + the code's log lift for the targets at the flat `positions`.

        If `grad` is given, also write the output matrices' gradients to it and return the hidden state gradients.
        """
        n_steps, hidden, n_lanes = states.shape
        d_to_class, d_to_unit = (grad.to_class, grad.to_unit) if grad else (None, None)
        features = np.ones((n_steps, n_lanes, hidden + 1), states.dtype)
        features[:, :, :hidden] = states.transpose(0, 2, 1)
        features = features.reshape(-1, hidden + 1)
        targets, is_coded, code_ids = self._split(targets.ravel())
        log_lifts, d_coded = self._lifts(features[is_coded], code_ids, grad)
        order = positions[np.argsort(self.class_of[targets[positions]], kind="stable")]
        rows = features.take(order, axis=0)
        sorted_targets = targets[order].astype(np.intp)
        classes = self.class_of[sorted_targets].astype(np.intp)

        log_p, d_rows = _softmax(
            self.to_class,
            rows,
            classes,
            [(0, len(rows), 0, len(self.to_class))],
            d_to_class,
        )
        # The first class contains only `RARE`, so its rows skip the within-class softmax.
        row_bounds = np.searchsorted(classes, np.arange(1, len(self.class_bounds)))
        non_rare = slice(row_bounds[0], None)
        unit_bounds = pairwise(self.class_bounds[1:].tolist())
        blocks = [
            (*row_span, *unit_span)
            for row_span, unit_span in zip(
                pairwise((row_bounds - non_rare.start).tolist()), unit_bounds
            )
        ]
        local_targets = sorted_targets[non_rare] - self.class_bounds[classes[non_rare]]
        unit_log_p, d_unit_rows = _softmax(
            self.to_unit, rows[non_rare], local_targets, blocks, d_to_unit
        )
        log_p[non_rare] += unit_log_p

        log_probabilities = np.zeros(targets.size)
        log_probabilities[order] = log_p
        log_probabilities[is_coded] += log_lifts
        if not grad:
            return log_probabilities, None
        d_rows[non_rare] += d_unit_rows
        features[order] = d_rows
        features[is_coded] += d_coded
        return (
            log_probabilities,
            features.reshape(n_steps, n_lanes, -1)[:, :, :hidden]
            .transpose(0, 2, 1)
            .copy(),
        )

    def _lifts(
        self, rows: np.ndarray, code_ids: np.ndarray, grad: "Network | None"
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each code's log lift over its count-based prior and, if `grad` is given, the gradient of `rows`.

        The hidden state shifts the log-odds of every branch, so the probabilities of all codes still sum to 1.
        """
        signs = self.codes.signs(code_ids)
        branch_probs = self.codes.branch_shares(code_ids).astype(rows.dtype)
        sibling_mass = (1 - branch_probs) * np.exp(
            (-signs * (rows @ self.to_bits.T)).clip(-_MAX_SCORE, _MAX_SCORE)
        )
        normalizers = branch_probs + sibling_mass
        log_lifts = -np.log(normalizers).sum(axis=1)
        if not grad:
            return log_lifts, None
        d_logits = -signs * sibling_mass / normalizers
        grad.to_bits[:] = d_logits.T @ rows
        return log_lifts, d_logits @ self.to_bits


class Learner:
    """Trains a network in place by truncated backpropagation through time, with Adam (Kingma and Ba 2015)."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network
        self.learning_rate = learning_rate
        self._mean, self._square = np.zeros((2, len(network.weights)), np.float32)
        self._n_updates = 0

    def train(self, stream: Iterable[np.ndarray]) -> int:
        """Train for one pass over concatenated documents and return the token count.

        The result does not depend on how `stream` is batched.
        """
        chunk_size = self.network.architecture.tokens_per_stretch
        pending = [np.array([END])]
        n_tokens = 0
        for units in stream:
            pending.append(units)
            n_full_chunks = (n_tokens % chunk_size + len(units)) // chunk_size
            n_tokens = n_tokens + len(units)
            for _ in range(n_full_chunks):
                buffered = np.concatenate(pending)
                self._train_in_lanes(buffered[: chunk_size + 1])
                pending = [buffered[chunk_size:]]
        self._train_in_lanes(np.concatenate(pending))
        return n_tokens

    def _train_in_lanes(self, units: np.ndarray) -> None:
        """Train to predict all units but the first. Short inputs use fewer lanes; any remainder gets its own lane."""
        window = self.network.architecture.window
        n_targets = len(units) - 1
        n_lanes = min(max(n_targets // (window * _MIN_UPDATES), 1), _MAX_LANES)
        n_packed = n_targets - n_targets % n_lanes
        inputs, targets = (
            seq.reshape(n_lanes, -1).T.copy()
            for seq in (units[:n_packed], units[1 : n_packed + 1])
        )
        state = self.network.blank_state(n_lanes)
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            gradient, state = self.network.gradient(
                inputs[steps], targets[steps], state
            )
            self._step(gradient)
        if n_packed < n_targets:
            self._train_in_lanes(units[n_packed:])

    def _step(self, gradient: np.ndarray) -> None:
        self._n_updates += 1
        # A small epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
        gradient += 1e-12
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        # The moments are stored as exponentially decayed sums, which are 10 and 100 times the moving averages.
        step = np.sqrt(self._square, out=gradient)
        step += 1
        np.divide(self._mean, step, out=step)
        step *= (
            self.learning_rate
            * math.sqrt(1 - 0.99**self._n_updates)
            / (1 - 0.9**self._n_updates)
        )
        self.network.weights -= step


def _softmax(
    matrix: np.ndarray,
    rows: np.ndarray,
    targets: np.ndarray,
    blocks: list[tuple],
    d_matrix: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each row's target log-probability. If `d_matrix` is given, fill it and also return the gradient of `rows`.

    A block (row_start, row_end, out_start, out_end) applies a softmax over the outputs `matrix[out_start:out_end]` to
    `rows[row_start:row_end]`. All logits share one flat buffer, so only the matrix products are computed per block.
    """
    row_starts, row_ends, out_starts, out_ends = np.array(blocks).T
    offsets = lengths_to_offsets(
        np.repeat(out_ends - out_starts, row_ends - row_starts)
    )
    logits = np.empty(offsets[-1], rows.dtype)
    block_views = [
        (
            logits[offsets[row_start] : offsets[row_end]].reshape(
                row_end - row_start, -1
            ),
            slice(row_start, row_end),
            slice(out_start, out_end),
        )
        for row_start, row_end, out_start, out_end in blocks
        if row_start < row_end
    ]
    for view, row_slice, out_slice in block_views:
        np.dot(rows[row_slice], matrix[out_slice].T.copy(), out=view)
    target_indices = offsets[:-1] + targets
    log_p = logits.clip(-_MAX_SCORE, _MAX_SCORE, out=logits)[target_indices]
    normalizers = np.add.reduceat(np.exp(logits, out=logits), offsets[:-1])
    log_p -= np.log(normalizers)
    if d_matrix is None:
        return log_p, None
    logits[target_indices] -= normalizers
    logits *= np.repeat(1 / normalizers, np.diff(offsets))
    d_rows = np.empty_like(rows)
    for view, row_slice, out_slice in block_views:
        np.dot(view.T, rows[row_slice], out=d_matrix[out_slice])
        np.dot(view, matrix[out_slice], out=d_rows[row_slice])
    return log_p, d_rows


def _pack_documents_into_lanes(
    units: np.ndarray, offsets: np.ndarray, n_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack documents greedily, longest first, appending each to the shortest lane.

    Returns the units and their document indices (-1 for padding), both of shape (steps, lanes).
    """
    lengths = np.diff(offsets)
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    assignments = []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(lengths[doc]), lane))
        assignments.append((doc, lane, start))
    shape = (n_lanes, max(lane_heap)[0])
    packed = np.full(shape, END, units.dtype)
    doc_indices = np.full(shape, -1, np.int32)
    for doc, lane, start in assignments:
        steps = slice(start, start + lengths[doc])
        packed[lane, steps], doc_indices[lane, steps] = (
            units[offsets[doc] : offsets[doc + 1]],
            doc,
        )
    return packed.T.copy(), doc_indices.T.copy()

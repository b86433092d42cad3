"""A character-level BiLSTM-CRF in NumPy, with training and batched decoding of text windows.

The input gate is one minus the forget gate, which saves a quarter of the work at no cost in accuracy (Greff et al.,
"LSTM: A Search Space Odyssey", 2017).

Array axes are time, direction (if any), feature and example. Tags follow the BIO scheme: tag 0 is outside any span,
and kind k has tag 2k + 1 for the first character of a span and 2k + 2 for the rest.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The vocabulary is ASCII. Digits share one symbol, uppercase letters another, and non-ASCII characters become "?".
_VOCAB_SIZE = 128
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.digits + string.ascii_uppercase).encode(), b"0" * 10 + b"A" * 26
)
PADDING = b" "

_FORBIDDEN_SCORE = -1e9


class Span(NamedTuple):
    """Code points from `start` up to but not including `end`."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A short text and all of its labeled spans."""

    text: str
    spans: Sequence[Span]


class Weights(NamedTuple):
    """Model parameters. Per direction, `gates` maps [hidden, embedding, 1] to [forget gate, output gate, candidate]."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray


class _StepState(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def encode_symbols(text: str) -> bytes:
    """Encode the text as one normalized ASCII symbol per code point."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


class Tagger(NamedTuple):
    """A sequence tagger that finds spans of the given `kinds`."""

    kinds: Sequence[str]
    weights: Weights

    def _run(self, symbols: np.ndarray) -> Iterator[_StepState]:
        """Run the LSTM in both directions at once, yielding the state at each time step."""
        weights = self.weights
        units = self.weights.output.shape[2]
        hidden = cell = np.zeros((2, units, symbols.shape[1]), weights.gates.dtype)
        ones = np.ones_like(hidden[:, :1])
        for step_symbols in _stack_bidirectional(symbols):
            inputs = np.concatenate(
                [
                    hidden,
                    weights.embedding.take(step_symbols, axis=0).swapaxes(1, 2),
                    ones,
                ],
                axis=1,
            )
            gates = weights.gates @ inputs
            gates = np.tanh(gates, out=gates).reshape(2, 3, units, -1)
            # Rescale tanh to (0, 1) to get a sigmoid.
            gates[:, :2] += 1
            gates[:, :2] *= 0.5
            prev_cell = cell
            cell = (cell - gates[:, 2]) * gates[:, 0] + gates[:, 2]
            tanh_cell = np.tanh(cell)
            hidden = gates[:, 1] * tanh_cell
            yield _StepState(inputs, gates, prev_cell, tanh_cell, hidden)

    def _scores(self, symbols: np.ndarray, steps: Iterable[_StepState]) -> np.ndarray:
        scores = np.tile(self.weights.output_bias, (len(symbols), 1, symbols.shape[1]))
        for t, step in enumerate(steps):
            forward, backward = self.weights.output @ step.hidden
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def tag_scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the LSTM's emission score for each time step, tag and window."""
        return self._scores(symbols, self._run(symbols))

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each window, using the outside tag as the start and end state."""
        transitions = self.weights.transitions
        windows = np.arange(scores.shape[2])
        path_scores = scores.copy()
        path_scores[0] += transitions[0, :, None]
        for t in range(1, len(scores)):
            path_scores[t] += (
                path_scores[t - 1, :, None] + transitions[:, :, None]
            ).max(axis=0)
        tags = np.zeros((len(scores) + 1, len(windows)), np.int64)
        for t in range(len(scores) - 1, -1, -1):
            tags[t] = (path_scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
        return tags[:-1]

    def may_hold_spans(self, scores: np.ndarray) -> np.ndarray:
        """Return False for windows whose best path provably has no spans, at a tenth of the cost of Viterbi decoding.

        For each kind, track an upper bound on the gain over the outside tag of a span ending at the current position.
        """
        relative_transitions = self.weights.transitions - self.weights.transitions[0, 0]
        begin_bound = (
            relative_transitions[:, 1::2].max(axis=0)[:, None]
            + relative_transitions[:, 0].max()
        )
        inside_bound = relative_transitions[:, 2::2].max(axis=0)[:, None]
        gain = max_gain = np.full_like(scores[0, 1::2], -np.inf)
        for step_scores in scores:
            gain = (
                np.maximum(
                    step_scores[1::2] + begin_bound,
                    gain + step_scores[2::2] + inside_bound,
                )
                - step_scores[0]
            )
            max_gain = np.maximum(max_gain, gain)
        return (max_gain > 0).any(axis=0)

    def spans_of(self, tags: np.ndarray) -> list[Span]:
        """Convert one window's BIO tags to spans."""
        boundaries = [
            *np.flatnonzero((tags == 0) | (tags % 2 == 1)).tolist(),
            len(tags),
        ]
        starts = np.flatnonzero(tags % 2 == 1)
        ends = np.take(boundaries, np.searchsorted(boundaries, starts, "right"))
        return [
            Span(self.kinds[tags[start] // 2], start, end)
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood of `tags` and its score and transition gradients by forward-backward."""
        num_tags = scores.shape[1]
        one_hot = np.eye(num_tags)[np.pad(tags, ((1, 1), (0, 0)))].swapaxes(1, 2)
        scores = scores - scores.max(axis=1, keepdims=True)
        factors = np.concatenate(
            [one_hot[:1], np.exp(scores, dtype=np.float64), one_hot[-1:]]
        )
        exp_transitions = np.exp(self.weights.transitions, dtype=np.float64)
        forward = factors.copy()
        backward = np.ones_like(factors)
        scale = np.ones_like(factors[:, :1])
        for t in range(1, len(factors)):
            forward[t] *= exp_transitions.T @ forward[t - 1]
            scale[t] = forward[t].sum(axis=0)
            forward[t] /= scale[t]
        factors /= scale
        for t in range(len(factors) - 1, 0, -1):
            backward[t - 1] = exp_transitions @ (factors[t] * backward[t])

        expected_counts = exp_transitions * np.tensordot(
            forward[:-1], (factors * backward)[1:], ([0, 2], [0, 2])
        )
        observed_counts = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 2], [0, 2]))
        loss = (
            np.log(scale).sum()
            - (one_hot[1:-1] * scores).sum()
            - (observed_counts * self.weights.transitions).sum()
        )
        return (
            loss,
            (forward * backward - one_hot)[1:-1].astype(scores.dtype),
            expected_counts - observed_counts,
        )

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Weights]:
        """Compute the negative log-likelihood of a batch, and its gradients by backpropagation through time."""
        weights = self.weights
        steps = list(self._run(symbols))
        loss, d_scores, d_transitions = self._crf_gradients(
            self._scores(symbols, steps), tags
        )
        inputs, gates, prev_cell, tanh_cell, hidden = map(np.stack, zip(*steps))
        seq_len, _, units, batch_size = hidden.shape
        d_hidden = weights.output.swapaxes(1, 2) @ _stack_bidirectional(d_scores)

        # Precompute each gate's local derivative, so the loop only has to propagate the hidden and cell gradients.
        forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        d_gates = np.stack(
            [
                2 * forget_gate * (1 - forget_gate),
                2 * output_gate * (1 - output_gate),
                1 - candidate**2,
            ],
            axis=2,
        )
        d_gates *= np.stack([prev_cell - candidate, tanh_cell, 1 - forget_gate], axis=2)
        hidden_to_cell = output_gate * (1 - tanh_cell**2)
        d_inputs = np.empty_like(inputs)
        d_hidden_next = d_cell_next = 0
        for t in range(seq_len - 1, -1, -1):
            d_hidden_t = d_hidden[t] + d_hidden_next
            d_cell_t = d_hidden_t * hidden_to_cell[t] + d_cell_next
            d_gates[t] *= np.stack([d_cell_t, d_hidden_t, d_cell_t], axis=1)
            d_inputs[t] = weights.gates.swapaxes(1, 2) @ d_gates[t].reshape(
                2, -1, batch_size
            )
            d_hidden_next = d_inputs[t, :, :units]
            d_cell_next = d_cell_t * forget_gate[t]

        d_gates = d_gates.reshape(seq_len, 2, -1, batch_size)
        symbol_ids = _stack_bidirectional(symbols).ravel()
        d_features = np.moveaxis(d_inputs[:, :, units:-1], 2, 0)
        return loss, Weights(
            np.column_stack(
                [
                    np.bincount(symbol_ids, d_feature.ravel(), _VOCAB_SIZE)
                    for d_feature in d_features
                ]
            ),
            (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            (_stack_bidirectional(d_scores) @ hidden.swapaxes(2, 3)).sum(axis=0),
            d_scores.sum(axis=0).sum(axis=1, keepdims=True),
            d_transitions,
        )


def init_tagger(
    kinds: Sequence[str], units: int = 12, features: int = 7, seed: int = 0
) -> Tagger:
    """Initialize a tagger with random weights, a positive forget gate bias and BIO transition constraints."""
    normal = np.random.default_rng(seed).normal
    num_tags = 2 * len(kinds) + 1
    gates = normal(0, 0.15, (2, 3 * units, units + features + 1))
    gates[:, :units, -1] = 0.75
    output_bias = 2 * np.eye(num_tags, 1)
    transitions = np.zeros((num_tags, num_tags))
    for inside_tag in range(2, num_tags, 2):
        transitions[:, inside_tag] = _FORBIDDEN_SCORE
        transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    weights = (
        normal(0, 0.5, (_VOCAB_SIZE, features)),
        gates,
        normal(0, 0.2, (2, num_tags, units)),
        output_bias,
        transitions,
    )
    return Tagger(
        tuple(kinds), Weights(*(array.astype(np.float32) for array in weights))
    )


def encode_examples(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the examples as symbol and tag arrays, padded to the longest example."""
    max_len = max(len(example.text) for example in examples)
    symbols = np.frombuffer(
        b"".join(
            encode_symbols(example.text).ljust(max_len, PADDING) for example in examples
        ),
        np.uint8,
    )
    tags = np.zeros((max_len, len(examples)), np.int8)
    for column, example in enumerate(examples):
        for kind, start, end in example.spans:
            tags[start, column] = 2 * kinds.index(kind) + 1
            tags[start + 1 : end, column] = 2 * kinds.index(kind) + 2
    return symbols.reshape(-1, max_len).T, tags


def train_tagger(
    examples: Sequence[Example],
    kinds: Sequence[str],
    num_steps: int = 400,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Train a tagger with Adam, gradient clipping and learning rate decay. An example's spans must not overlap."""
    tagger = init_tagger(kinds, seed=seed)
    rng = np.random.default_rng(seed)
    symbols, tags = encode_examples(examples, kinds)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger.weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        _, gradients = tagger.loss_and_gradients(
            symbols[:, batch_indices], tags[:, batch_indices]
        )
        norm = max(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)),
            batch_size,
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (num_steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            tagger.weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * (np.square(gradient / norm) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return tagger

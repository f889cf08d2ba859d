"""A character-level tagger in NumPy: a bidirectional LSTM with a linear-chain CRF output layer.

Arrays have shape (time, ..., window), so each time step is one small matrix multiplication batched over
many windows and both directions. Tag 0 marks characters outside any span.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tarmac.llm import arrays

# Each ASCII character has its own symbol, and all others map to OTHER. Symbols above PADDING encode digit run lengths.
OTHER, PADDING, SYMBOLS = 128, 129, 150
# Each window tags CORE characters, with MARGIN characters of context on each side that overlap adjacent windows.
CORE, MARGIN = 224, 32

# Clipping transition scores lets most characters skip Viterbi decoding; see `_best_tags`.
_MAX_TRANSITION = 1.0
_WINDOWS_AT_ONCE = 512


class Tagger(NamedTuple):
    """BiLSTM-CRF weights. The rows of `gates` are the input, forget and output gates, then the cell candidate."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def tag(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict a tag for every symbol in the texts delimited by `bounds`.

        The network runs over overlapping windows. Each character is scored by the window whose core contains
        it, and each text is decoded as a single sequence, so spans can cross window boundaries.
        """
        window_counts = -(-np.diff(bounds) // CORE)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = bounds[text_idx] + CORE * arrays.concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        max_gain = self._lead_needed()
        tags = np.zeros(len(symbols), np.uint8)
        positions = np.zeros(0, np.int64)
        scores = np.zeros((0, len(self.bias)), np.float32)
        for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            index = starts[batch] + np.arange(-MARGIN, CORE + MARGIN)[:, None]
            in_bounds = (index >= bounds[text_idx[batch]]) & (
                index < bounds[text_idx[batch] + 1]
            )
            emissions = self.emissions(
                np.where(in_bounds, symbols.take(index, mode="clip"), PADDING)
            )[0][MARGIN:-MARGIN]
            is_ambiguous = (
                (emissions[:, 1:] + max_gain).max(axis=1) >= emissions[:, 0]
            ) & in_bounds[MARGIN:-MARGIN]
            window, step = np.nonzero(is_ambiguous.T)
            positions = np.concatenate([positions, starts[batch][window] + step])
            scores = np.concatenate([scores, emissions[step, :, window]])
            # Only the last ambiguous run can continue into the next batch, so decode and release the others now.
            cutoff = np.flatnonzero(np.diff(positions, prepend=-2) > 1).max(initial=0)
            tags[positions[:cutoff]] = self._best_tags(
                positions[:cutoff], scores[:cutoff], bounds
            )
            positions = positions[cutoff:]
            scores = scores[cutoff:]
        tags[positions] = self._best_tags(positions, scores, bounds)
        return tags

    def emissions(
        self, symbols: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return emission scores shaped (time, tag, window) and each step's input: hidden state, embedding and a 1."""
        (steps, batch_size), dim = symbols.shape, self.readout.shape[2]
        inputs = np.empty(
            (steps + 1, 2, self.gates.shape[2], batch_size), self.gates.dtype
        )
        embedded = self.embedding.take(symbols, axis=1).transpose(1, 0, 2)
        inputs[:steps, 0, dim:-1], inputs[:steps, 1, dim:-1] = embedded, embedded[::-1]
        inputs[0, :, :dim], inputs[:, :, -1] = 0, 1
        cell = np.zeros((2, dim, batch_size), self.gates.dtype)
        for step in range(steps):
            gate = self.gates @ inputs[step]
            gate /= (gate_norm := _softsign_denominator(gate))
            gate[:, : 3 * dim] += 1
            gate[:, : 3 * dim] *= 0.5
            prev_cell = cell
            cell = gate[:, :dim] * gate[:, 3 * dim :]
            cell += prev_cell * gate[:, dim : 2 * dim]
            cell_act = cell / (cell_norm := _softsign_denominator(cell))
            np.multiply(
                gate[:, 2 * dim : 3 * dim], cell_act, out=inputs[step + 1, :, :dim]
            )
            if cache is not None:
                cache.append((gate, gate_norm, prev_cell, cell_act, cell_norm))
        scores = self.readout[0] @ inputs[1:, 0, :dim]
        scores += self.readout[1] @ inputs[:0:-1, 1, :dim]
        scores += self.bias
        return scores, inputs

    def _lead_needed(self) -> np.ndarray:
        """Return the maximum transition score gain from using each nonzero tag instead of tag 0."""
        trans = self.transitions
        return ((trans - trans[:, :1]).max(axis=0) + (trans - trans[:1]).max(axis=1))[
            1:, None
        ]

    def _best_tags(
        self, places: np.ndarray, scores: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Run batched Viterbi decoding over the runs of ambiguous positions in `places`.

        At every other position, tag 0 leads by more than transitions can offset, so it is on the optimal path.
        The runs between those positions can therefore be decoded independently to recover that path.
        """
        is_run_start = (np.diff(places, prepend=-2) > 1) | (
            bounds[np.searchsorted(bounds, places)] == places
        )
        starts = np.flatnonzero(is_run_start)
        lengths = np.diff(starts, append=len(places))
        longest_first = np.argsort(-lengths)
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        path_scores = scores.copy()
        backpointers = np.zeros(scores.shape, np.uint8)
        path_scores[starts] += self.transitions[0]
        for step, count in enumerate(active_counts[1:], 1):
            indices = starts[:count] + step
            candidates = path_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = candidates.argmax(axis=1)
            path_scores[indices] += candidates.max(axis=1)
        tags = np.zeros(len(places), np.uint8)
        last_indices = starts + lengths - 1
        tags[last_indices] = (
            path_scores[last_indices] + self.transitions[:, 0]
        ).argmax(axis=1)
        for step in range(len(active_counts) - 1, 0, -1):
            indices = starts[: active_counts[step]] + step
            tags[indices - 1] = backpointers[indices, tags[indices]]
        return tags


def _softsign_denominator(values: np.ndarray) -> np.ndarray:
    """Return d = sqrt(1 + x^2). The activation x / d is a faster alternative to tanh, with derivative 1 / d^3."""
    squares = np.square(values)
    squares += 1
    return np.sqrt(squares, out=squares)


def encode_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode UTF-8 texts as one symbol per character.

    The first digit of a number keeps its own symbol, and the remaining digits encode the number's length. Digit
    grouping distinguishes phone numbers from dates and amounts, and a small network is poor at counting digits.
    """
    symbols = []
    for part, part_offsets in arrays.parts(data, offsets, _is_digit):
        encoded = np.minimum(part, OTHER)
        digit_runs = arrays.find_runs(_is_digit(part), part_offsets)
        tail_len = digit_runs.ends - digit_runs.starts - 1
        encoded[arrays.concat_ranges(digit_runs.starts + 1, tail_len)] = np.repeat(
            np.minimum(PADDING + tail_len, SYMBOLS - 1), tail_len
        )
        symbols.append(encoded[arrays.is_utf8_char_start(part)])
    return np.concatenate(symbols)


def _is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def init_tagger(
    num_tags: int, hidden_dim: int, embedding_dim: int, seed: int
) -> Tagger:
    """Initialise random weights, with positive forget gate biases and embeddings clustered by character class."""
    rng = np.random.default_rng(seed)
    char_classes = [
        (char.isalpha(), char.isdigit()) if char.isalnum() else char
        for char in map(chr, range(OTHER))
    ]
    # Zero gets its own class because a leading zero indicates that a number is not an amount.
    char_classes[ord("0")] = "0"
    char_classes += [(True, False), " ", *[(False, True)] * (SYMBOLS - PADDING - 1)]
    centres = {
        char_class: rng.normal(0, 1, embedding_dim)
        for char_class in dict.fromkeys(char_classes)
    }
    noise = rng.normal(0, 0.8, (embedding_dim, SYMBOLS))[
        :, arrays.lower_ascii(np.arange(SYMBOLS, dtype=np.uint8))
    ]
    embeddings = (
        np.array([centres[char_class] for char_class in char_classes]).T + noise
    )
    gates = rng.normal(0, 0.12, (2, 4 * hidden_dim, hidden_dim + embedding_dim + 1))
    gates[:, hidden_dim : 2 * hidden_dim, -1] = np.linspace(0.3, 1.6, hidden_dim)
    weights = (
        embeddings,
        gates,
        rng.normal(0, 0.2, (2, num_tags, hidden_dim)),
        np.zeros((num_tags, 1)),
        np.eye(num_tags),
    )
    return Tagger(*(weight.astype(np.float32) for weight in weights))


def train(
    tagger: Tagger,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float = 0.02,
) -> Tagger:
    """Maximise the CRF likelihood with Adam. `next_batch` returns symbols and tags, both shaped (time, window)."""
    tagger = Tagger(*(weight.copy() for weight in tagger))
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        gradients = loss_and_gradients(tagger, *next_batch())[1]
        clip_scale = min(
            1.0,
            0.1 / (np.sqrt(sum((gradient**2).sum() for gradient in gradients)) + 1e-12),
        )
        step_size = (
            rate
            * min(1.0, 2.5 * (1 - (step - 1) / steps))
            * np.sqrt(1 - 0.98**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (clip_scale * gradient - m)
            v += 0.02 * ((clip_scale * gradient) ** 2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-7)
        np.clip(
            tagger.transitions,
            -_MAX_TRANSITION,
            _MAX_TRANSITION,
            out=tagger.transitions,
        )
    return tagger


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the negative log-likelihood per character and its gradients using backpropagation through time."""
    cache: list = []
    scores, inputs = tagger.emissions(symbols, cache)
    loss, d_scores, d_transitions = _crf_loss(scores, tags, tagger.transitions)
    dim = tagger.readout.shape[2]
    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_readout = (d_outputs @ inputs[1:, :, :dim].swapaxes(2, 3)).sum(axis=0)
    d_hidden = tagger.readout.swapaxes(1, 2) @ d_outputs

    weights_t = np.ascontiguousarray(tagger.gates[:, :, :-1].swapaxes(1, 2))
    d_weights = np.zeros_like(tagger.gates)
    d_inputs = np.empty_like(inputs[1:, :, :-1])
    d_gate = np.empty_like(cache[0][0])
    d_state = d_cell = 0
    for step in range(len(symbols) - 1, -1, -1):
        gate, gate_norm, prev_cell, cell_act, cell_norm = cache[step]
        in_gate, forget_gate, out_gate, candidate = (
            gate[:, start : start + dim] for start in range(0, 4 * dim, dim)
        )
        d_out = d_hidden[step] + d_state
        d_cell = d_cell + d_out * out_gate / (cell_norm * cell_norm * cell_norm)
        np.concatenate(
            [
                d_cell * candidate,
                d_cell * prev_cell,
                d_out * cell_act,
                2 * d_cell * in_gate,
            ],
            axis=1,
            out=d_gate,
        )
        d_gate /= 2 * gate_norm * gate_norm * gate_norm
        d_weights += d_gate @ inputs[step].swapaxes(1, 2)
        d_state = np.matmul(weights_t, d_gate, out=d_inputs[step])[:, :dim]
        d_cell = d_cell * forget_gate

    d_embedded = (d_inputs[:, 0, dim:] + d_inputs[::-1, 1, dim:]).swapaxes(0, 1)
    d_embedding = np.stack(
        [np.bincount(symbols.ravel(), row.ravel(), SYMBOLS) for row in d_embedded]
    )
    return loss, Tagger(
        d_embedding,
        d_weights,
        d_readout,
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using the scaled forward-backward algorithm."""
    steps, num_tags, _ = scores.shape
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -30)
    exp_scores = np.exp(scores)
    exp_trans = np.exp(transitions)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(steps):
        unscaled = (
            exp_scores[step] * (exp_trans.T @ forward[step - 1])
            if step
            else exp_scores[0]
        )
        scales[step] = unscaled.sum(axis=0)
        forward[step] = unscaled / scales[step]
    exp_scores /= scales
    for step in range(steps - 1, 0, -1):
        backward[step - 1] = exp_trans @ (exp_scores[step] * backward[step])
    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(scores.dtype)
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_trans * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss / tags.size,
        (forward * backward - one_hot) / tags.size,
        (expected_counts - observed_counts) / tags.size,
    )

"""A character-level BiLSTM-CRF tagger (after Lample et al., 2016), implemented in numpy.

The model is small enough to run on every character of a corpus. Gates use softsign, which is much cheaper
than tanh. Arrays have shape (time, ..., window), so each step is vectorized across windows.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyhall.llm.arrays import get_binary_buffers, run_start_mask, sizes_to_offsets

OUTSIDE_TAG = 0
PADDING = ord("\n")
WINDOW = 320
OVERLAP = 48

_STRIDE = WINDOW - OVERLAP
_WINDOW_BATCH_SIZE = 2048
_NON_ASCII = 128
_SYMBOL_OF_BYTE = bytes(
    ord("0") if chr(byte).isdecimal() else min(byte, _NON_ASCII) for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_symbols(utf8: bytes) -> np.ndarray:
    """Encode one symbol per code point. Digits share one symbol, non-ASCII shares another, and the rest is unchanged."""
    return np.frombuffer(utf8.translate(_SYMBOL_OF_BYTE, _CONTINUATION_BYTES), np.uint8)


def _softsign(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    scale = np.abs(values, out=out)
    scale += 1
    return np.divide(values, scale, out=scale)


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF weights. The first axis of the LSTM and readout weights is the direction."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        tag_count: int,
        hidden_dim: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> Self:
        gates = rng.normal(0, 0.3, (2, 4 * hidden_dim, hidden_dim + embedding_dim + 1))
        gates[:, hidden_dim : 2 * hidden_dim, -1] = (
            2  # Bias the forget gate to retain the cell state by default.
        )
        embedding = rng.normal(0, 0.1, (embedding_dim, _NON_ASCII + 1))
        readout = rng.normal(0, 1, (2, tag_count, hidden_dim))
        return cls(
            *[
                param.astype(np.float32)
                for param in (
                    embedding,
                    gates,
                    readout,
                    np.zeros((tag_count, tag_count)),
                )
            ]
        )

    @classmethod
    def train(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        tag_count: int,
        steps: int,
        hidden_dim: int = 8,
    ) -> Self:
        """Train on labelled windows of symbols, minimizing the CRF negative log-likelihood with Adam."""
        rng = np.random.default_rng(0)
        tagger = cls.untrained(tag_count, hidden_dim, hidden_dim // 2 + 1, rng)
        params = list(vars(tagger).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(symbols.shape[1], size=48)
            learning_rate = (
                0.08
                * min(1, 2 * (1 - step / (steps + 1)))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            grads = astuple(
                tagger.loss_and_gradient(symbols[:, batch], tags[:, batch])[1]
            )
            for param, grad, first_moment, second_moment in zip(
                params, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        return tagger

    def spans(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """Return (row, tag, start, exclusive end), in code points, for each run of a tag other than `OUTSIDE_TAG`.

        Each text is decoded in overlapping windows. Adjacent paths are stitched where they agree closest to
        the middle of their overlap, so each text gets a single path and spans may cross window boundaries.
        """
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        # Each text starts in a new window and is followed by padding that fills the overlap.
        starts = (
            sizes_to_offsets(-(-(lengths + OVERLAP) // _STRIDE) * _STRIDE) + OVERLAP
        )
        run_lengths = np.column_stack([lengths, np.diff(starts) - lengths]).ravel()
        stream = np.full(starts[-1], PADDING, np.uint8)
        stream[OVERLAP:][np.tile([True, False], len(lengths)).repeat(run_lengths)] = (
            encode_symbols(get_binary_buffers(texts)[0].tobytes())
        )
        windows = sliding_window_view(stream, WINDOW)[::_STRIDE]
        batches = np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE))
        paths = np.concatenate(
            [self.best_paths(np.ascontiguousarray(batch.T)).T for batch in batches]
        )

        tails = paths[:-1, _STRIDE:]
        heads = paths[1:, :OVERLAP]
        positions = np.arange(OVERLAP, dtype=np.int16)
        stitch_points = (
            np.abs(positions - OVERLAP // 2) + np.int16(OVERLAP) * (tails != heads)
        ).argmin(axis=1)
        np.copyto(heads, tails, where=positions < stitch_points[:, None])
        tags = paths[:, :_STRIDE].ravel()

        bounds = np.append(np.flatnonzero(run_start_mask(tags)), len(tags))
        tagged = np.flatnonzero(tags[bounds[:-1]] != OUTSIDE_TAG)
        rows = np.searchsorted(starts - OVERLAP, bounds[tagged + 1] - 1, "right") - 1
        span_starts, span_ends = (
            np.clip(bounds[tagged + side] - starts[rows], 0, lengths[rows])
            for side in (0, 1)
        )
        return list(
            zip(
                *(
                    column[span_starts < span_ends].tolist()
                    for column in (rows, tags[bounds[tagged]], span_starts, span_ends)
                )
            )
        )

    def best_paths(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window, using Viterbi decoding.

        Backtracking is skipped when a path ends in `OUTSIDE_TAG` and that tag was always its own best predecessor.
        """
        trellis = self.scores(symbols)
        transitions = self.transitions[:, :, None].repeat(symbols.shape[1], axis=2)
        candidates = np.empty_like(transitions)
        best_score = np.empty_like(trellis[0])
        stays_outside = np.ones(symbols.shape, bool)
        for t in range(1, len(trellis)):
            np.add(trellis[t - 1, :, None], transitions, out=candidates)
            trellis[t] += candidates.max(axis=0, out=best_score)
            np.equal(
                candidates[OUTSIDE_TAG, OUTSIDE_TAG],
                best_score[OUTSIDE_TAG],
                out=stays_outside[t],
            )
        paths = np.full(symbols.shape, OUTSIDE_TAG, np.uint8)
        paths[-1] = trellis[-1].argmax(axis=0)
        tagged = np.flatnonzero((paths[-1] != OUTSIDE_TAG) | ~stays_outside.all(axis=0))
        tags = paths[-1, tagged]
        for t in reversed(range(len(trellis) - 1)):
            tags = (
                trellis[t].take(tagged, axis=1) + self.transitions.take(tags, axis=1)
            ).argmax(axis=0)
            paths[t, tagged] = tags
        return paths

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission scores, with shape (time, tag, window)."""
        scores = np.empty(
            (len(symbols), len(self.transitions), symbols.shape[1]), self.gates.dtype
        )
        for score, output in zip(scores, self._outputs(self.gates[0], symbols)):
            np.matmul(self.readout[0], output, out=score)
        for score, output in zip(
            scores[::-1], self._outputs(self.gates[1], symbols[::-1])
        ):
            score += self.readout[1] @ output
        return scores

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Self]:
        """Return the negative log-likelihood of the tags and its gradient with respect to each weight."""
        hidden_dim, tape = self.readout.shape[2], []
        states = self._read(symbols, tape)
        loss, d_scores, d_transitions = self._crf_loss(self._read_out(states), tags)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(self.gates.dtype)
        d_readout = (d_scores @ states[1:, :, :hidden_dim].mT).sum(axis=0)
        d_outputs = self.readout.mT @ d_scores

        gates, prev_cells, cell_activations = map(np.array, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        # Derivative of the cell state (or the output, for the output gate) with respect to each gate's pre-activation.
        d_preacts = np.concatenate(
            [candidate, prev_cells, cell_activations, input_gate], axis=2
        )
        d_preacts[:, :, : 3 * hidden_dim] *= (
            0.5 * (1 - np.abs(2 * gates[:, :, : 3 * hidden_dim] - 1)) ** 2
        )
        d_preacts[:, :, 3 * hidden_dim :] *= (1 - np.abs(candidate)) ** 2
        d_output_d_cell = output_gate * (1 - np.abs(cell_activations)) ** 2
        d_states, d_cell = np.zeros_like(states), 0
        for t in reversed(range(len(symbols))):
            d_output = d_outputs[t] + d_states[t + 1, :, :hidden_dim]
            d_cell = d_cell + d_output * d_output_d_cell[t]
            d_preacts[t] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            np.matmul(self.gates.mT, d_preacts[t], out=d_states[t])
            d_cell = d_cell * forget_gate[t]

        d_inputs = (d_states[:-1, 0] + d_states[-2::-1, 1])[:, hidden_dim:-1].swapaxes(
            0, 1
        )
        d_embedding = np.array(
            [
                np.bincount(symbols.ravel(), grad.ravel(), _NON_ASCII + 1)
                for grad in d_inputs
            ]
        )
        return loss, type(self)(
            d_embedding,
            (d_preacts @ states[:-1].mT).sum(axis=0),
            d_readout,
            d_transitions,
        )

    def _outputs(
        self, weights: np.ndarray, symbols: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one LSTM direction's output after each character. The next step overwrites the yielded buffer.

        Same computation as `_read`, but without the history needed for training, so it stays in the CPU cache.
        """
        hidden_dim = self.readout.shape[2]
        state = np.zeros((weights.shape[1], symbols.shape[1]), weights.dtype)
        state[-1] = 1
        output = state[:hidden_dim]
        inputs = state[hidden_dim:-1]
        preacts, gates = np.empty((2, len(weights), symbols.shape[1]), weights.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        control_gates = gates[: 3 * hidden_dim]
        cell = np.zeros_like(output)
        for symbol in symbols:
            # Symbols are always in range; "wrap" only avoids the copy of `out` that the default mode makes.
            self.embedding.take(symbol, axis=1, out=inputs, mode="wrap")
            _softsign(np.matmul(weights, state, out=preacts), out=gates)
            control_gates *= 0.5
            control_gates += 0.5
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            _softsign(cell, out=output)
            output *= output_gate
            yield output

    def _read(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run both directions and return the state (previous output, embedding, 1) at each step and after the last."""
        hidden_dim = self.readout.shape[2]
        states = np.empty(
            (len(symbols) + 1, 2, self.gates.shape[2], symbols.shape[1]),
            self.gates.dtype,
        )
        inputs = self.embedding.take(symbols, axis=1).swapaxes(0, 1)
        states[:-1, 0, hidden_dim:-1], states[:-1, 1, hidden_dim:-1] = (
            inputs,
            inputs[::-1],
        )
        states[0, :, :hidden_dim], states[:, :, -1] = 0, 1
        cell = np.zeros_like(states[0, :, :hidden_dim])
        for t in range(len(symbols)):
            gates = _softsign(self.gates @ states[t])
            control_gates = gates[:, : 3 * hidden_dim]
            control_gates *= 0.5
            control_gates += 0.5
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, hidden_dim, -1
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_activation = _softsign(cell)
            np.multiply(output_gate, cell_activation, out=states[t + 1, :, :hidden_dim])
            if tape is not None:
                tape.append((gates, prev_cell, cell_activation))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        direction_scores = self.readout @ states[1:, :, : self.readout.shape[2]]
        return direction_scores[:, 0] + direction_scores[::-1, 1]

    def _crf_loss(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss and its score and transition gradients, using the scaled forward-backward algorithm."""
        exp_scores = np.exp(scores, dtype=np.float64)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        alpha = exp_scores.copy()
        beta = np.ones_like(exp_scores)
        scales = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
        for t in range(len(exp_scores)):
            if t:
                alpha[t] *= exp_transitions.T @ alpha[t - 1]
            scales[t] = alpha[t].sum(axis=0)
            alpha[t] /= scales[t]
        exp_scores /= scales
        for t in reversed(range(1, len(exp_scores))):
            np.matmul(exp_transitions, exp_scores[t] * beta[t], out=beta[t - 1])
        one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
            np.float64
        )
        observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
        expected_counts = exp_transitions * (
            alpha[:-1] @ (exp_scores * beta)[1:].mT
        ).sum(axis=0)
        loss = (
            np.log(scales).sum()
            - (scores * one_hot).sum()
            - (self.transitions * observed_counts).sum()
        )
        return float(loss), alpha * beta - one_hot, expected_counts - observed_counts

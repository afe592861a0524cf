"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling (Cho et al., 2014).

Training stacks both directions into arrays of shape (time, direction, feature, window).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Input id used to pad a window past the end of its text.
PADDING = 256
# Inference batching: bytes per segment, maximum number of parallel windows (lanes), and minimum window length.
SEGMENT_BYTES = 2**21
LANES = 1024
SHORTEST_LANE = 256
LANES_PER_OUTPUT_BATCH = 64
# Maximum absolute difference per feature for two hidden states to be considered equal.
STATE_TOLERANCE = 1e-4


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign, x / (1 + |x|), in place. It resembles tanh at a quarter of the cost and cannot overflow."""
    divisors = np.abs(values)
    divisors += 1
    return np.divide(values, divisors, out=values)


def _gru_step(
    input_proj: np.ndarray, hidden_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the next state, the update and reset gates, and the candidate. The last two overwrite ``input_proj``."""
    hidden_size = state.shape[-2]
    gates = input_proj[..., : 2 * hidden_size, :]
    candidate = input_proj[..., 2 * hidden_size :, :]
    gates += hidden_proj[..., : 2 * hidden_size, :]
    _softsign(gates)
    gates += 1
    gates *= 0.5
    candidate += gates[..., hidden_size:, :] * hidden_proj[..., 2 * hidden_size :, :]
    state = state - _softsign(candidate)
    state *= gates[..., :hidden_size, :]
    state += candidate
    return state, gates, candidate


class BidirectionalGRU(NamedTuple):
    """Per-direction input and recurrent weights (update gate, reset gate, candidate), plus the output layer."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        hidden_size: int,
        n_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> BidirectionalGRU:
        shapes = (
            (2, 3 * hidden_size, PADDING + 1),
            (2, 3 * hidden_size, hidden_size),
            (2, n_labels, hidden_size),
            (n_labels, 1),
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(dtype) for shape in shapes))

    def _states(
        self, windows: np.ndarray, first: np.ndarray | float, tape: list
    ) -> np.ndarray:
        """Return the initial state and the state after each step, saving activations to ``tape`` for backpropagation."""
        hidden_size = self.recurrent.shape[2]
        states = np.empty(
            (len(windows) + 1, 2, hidden_size, windows.shape[1]), self.inputs.dtype
        )
        states[0] = first
        for t in range(len(windows)):
            input_proj = np.stack(
                [
                    self.inputs[0].take(windows[t], axis=1),
                    self.inputs[1].take(windows[~t], axis=1),
                ]
            )
            hidden_proj = self.recurrent @ states[t]
            states[t + 1], gates, candidate = _gru_step(
                input_proj, hidden_proj, states[t]
            )
            tape.append((gates, candidate, hidden_proj[:, 2 * hidden_size :]))
        return states

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        logits = self.output[0] @ forward + self.output[1] @ backward + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        exp_logits = np.exp(logits, out=logits)
        return np.divide(
            exp_logits, exp_logits.sum(axis=1, keepdims=True), out=exp_logits
        )

    def _sweep(
        self,
        side: int,
        windows: np.ndarray,
        carry_mask: np.ndarray,
        first: np.ndarray | float,
    ) -> np.ndarray:
        """Compute one direction's hidden states over consecutive windows, as if they were processed sequentially.

        All windows first run in parallel from a zero state. Each is then rerun from the previous window's final state
        until it converges to the states already computed, which happens quickly. This repeats until no initial state
        changes. The state is reset at text boundaries, where ``carry_mask`` is false.
        """
        n_lanes = windows.shape[1]
        embeddings = np.ascontiguousarray(self.inputs[side].T)
        states = np.empty(
            (len(windows), self.recurrent.shape[2], n_lanes), self.inputs.dtype
        )
        initial_states = np.zeros_like(states[0])
        timesteps, first_lane, shift = (
            (range(len(windows))[::-1], -1, -1) if side else (range(len(windows)), 0, 1)
        )

        def advance_state(
            state: np.ndarray, t: int, lanes: np.ndarray | slice
        ) -> np.ndarray:
            state = state * carry_mask[t, lanes]
            input_proj = embeddings.take(windows[t, lanes], axis=0).T.copy()
            return _gru_step(input_proj, self.recurrent[side] @ state, state)[0]

        state = initial_states
        for t in timesteps:
            states[t] = state = advance_state(state, t, slice(None))
        while True:
            boundary_states = np.roll(states[timesteps[-1]], shift, axis=1)
            boundary_states[:, first_lane] = first
            if not len(
                stale_lanes := np.flatnonzero(
                    np.abs(boundary_states - initial_states).max(axis=0)
                    > STATE_TOLERANCE
                )
            ):
                return states
            initial_states[:, stale_lanes] = state = boundary_states.take(
                stale_lanes, axis=1
            )
            for t in timesteps:
                state = advance_state(state, t, stale_lanes)
                has_changed = (
                    np.abs(state - states[t].take(stale_lanes, axis=1)).max(axis=0)
                    > STATE_TOLERANCE
                )
                if not len(stale_lanes := stale_lanes[has_changed]):
                    break
                states[t][:, stale_lanes] = state = state.compress(has_changed, axis=1)

    def label(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-byte label probabilities, in ordered batches, for the texts delimited by ``offsets``.

        Each direction's hidden state is carried through the entire text. If the input spans several segments, the
        backward states at the segment boundaries are computed first, so memory use does not grow with text length.
        """
        carry_mask = np.ones(len(data) + 1, bool)
        carry_mask[offsets] = False

        def run_segment(side: int, start: int, first: np.ndarray | float) -> np.ndarray:
            size = min(SEGMENT_BYTES, len(data) - start)
            window_len = max(-(-size // LANES), SHORTEST_LANE)
            # Only the end of the last segment is padded, and no text continues into the padding.
            padded = (
                np.pad(values[:size], (0, -size % window_len))
                for values in (data[start:], carry_mask[start + side :])
            )
            return self._sweep(
                side,
                *(values.reshape(-1, window_len).T.copy() for values in padded),
                first,
            )

        starts = range(0, len(data), SEGMENT_BYTES)
        forward_init = 0.0
        backward_inits = [0.0]
        for start in starts[:0:-1]:
            backward_inits.append(
                run_segment(1, start, backward_inits[-1])[0, :, 0].copy()
            )
        for start in starts:
            forward = run_segment(0, start, forward_init)
            backward = run_segment(1, start, backward_inits.pop())
            forward_init = forward[-1, :, -1].copy()
            for lane in range(0, forward.shape[2], LANES_PER_OUTPUT_BATCH):
                lane_slice = slice(lane, lane + LANES_PER_OUTPUT_BATCH)
                probs = self._probabilities(
                    forward[..., lane_slice], backward[..., lane_slice]
                ).transpose(2, 0, 1)
                yield probs.reshape(-1, len(self.bias))[
                    : len(data) - start - lane * len(forward)
                ]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, first: np.ndarray | float = 0.0
    ) -> tuple[float, BidirectionalGRU, np.ndarray]:
        """Return the mean per-byte cross-entropy against each window's label, its BPTT gradients and the final states."""
        hidden_size, tape = self.recurrent.shape[2], []
        states = self._states(windows, first, tape)
        loss_weights = ((windows != PADDING) / (windows != PADDING).sum()).astype(
            states.dtype
        )
        d_logits = self._probabilities(states[1:, 0], states[:0:-1, 1])
        target_idx = slice(None), labels, np.arange(len(labels))
        loss = -(loss_weights * np.log(d_logits[target_idx] + 1e-30)).sum()
        d_logits[target_idx] -= 1
        d_logits *= loss_weights[:, None]
        d_logits_stacked = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = self.output.transpose(0, 2, 1) @ d_logits_stacked

        d_input_proj = np.empty(
            (len(windows), 2, 3 * hidden_size, windows.shape[1]), states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = 0
        for t, (gates, candidate, hidden_proj) in reversed(list(enumerate(tape))):
            d_state = d_state + d_states[t]
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            d_candidate = d_state * (1 - update) * (1 - np.abs(candidate)) ** 2
            d_gates = np.concatenate(
                [d_state * (states[t] - candidate), d_candidate * hidden_proj], axis=1
            )
            d_gates *= 2 * np.minimum(gates, 1 - gates) ** 2
            d_input_proj[t, :, : 2 * hidden_size] = d_hidden_proj[
                t, :, : 2 * hidden_size
            ] = d_gates
            (
                d_input_proj[t, :, 2 * hidden_size :],
                d_hidden_proj[t, :, 2 * hidden_size :],
            ) = (d_candidate, d_candidate * reset)
            d_state = (
                d_state * update + self.recurrent.transpose(0, 2, 1) @ d_hidden_proj[t]
            )

        d_inputs = [
            [
                np.bincount(
                    input_ids.ravel(), d_input_proj[:, side, row].ravel(), PADDING + 1
                )
                for row in range(3 * hidden_size)
            ]
            for side, input_ids in enumerate((windows, windows[::-1]))
        ]
        gradient = BidirectionalGRU(
            inputs=np.array(d_inputs, states.dtype),
            recurrent=(d_hidden_proj @ states[:-1].transpose(0, 1, 3, 2)).sum(axis=0),
            output=(d_logits_stacked @ states[1:].transpose(0, 1, 3, 2)).sum(axis=0),
            bias=d_logits.sum(axis=(0, 2))[:, None],
        )
        return float(loss), gradient, states[-1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Clips the global gradient norm to 1 and updates the weights in place."""

    def __init__(self, network: BidirectionalGRU):
        self._network, self._steps = network, 0
        self._means, self._squares = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )

    def step(self, gradients: BidirectionalGRU, learning_rate: float) -> None:
        self._steps += 1
        norm = max(
            1.0,
            float(np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))),
        )
        for weights, gradient, m, v in zip(
            self._network, gradients, self._means, self._squares
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * (np.square(gradient / norm) - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**self._steps)
                / (np.sqrt(v / (1 - 0.99**self._steps)) + 1e-6)
            )

"""Forward and backward passes for a bidirectional GRU with attention pooling.

Both directions are stacked and computed together at each time step. The window (batch) axis is
last, so every gate is a contiguous block and each step takes only a few matrix multiplications.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over ``inputs`` (step, window, feature) that produces one logit per window.

    ``mask`` (step, window) is false for padding, which leaves the hidden state unchanged and
    receives zero attention weight.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        trace: bool = False,
    ) -> None:
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._steps = []
        update_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        size = weights["recurrent"].shape[-1]
        state = np.zeros((2, size, mask.shape[1]), inputs.dtype)
        self._states = np.empty((len(mask), 2 * size, mask.shape[1]), inputs.dtype)
        for step in range(len(mask)):
            x_proj = weights["input"] @ self._inputs[step].mT + weights["bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * size] + h_proj[:, : 2 * size])
            update = gates[:, :size] * update_mask[step]
            reset = gates[:, size:]
            h_term = h_proj[:, 2 * size :]
            candidate = np.tanh(x_proj[:, 2 * size :] + reset * h_term)
            if trace:
                self._steps.append((state, update, reset, h_term, candidate))
            state = state + update * (candidate - state)
            self._states[step, :size], self._states[-1 - step, size:] = state

        attention_scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute weight and input gradients by backpropagation through time. Requires ``trace=True``."""
        weights = self._weights
        size = self._weights["recurrent"].shape[-1]
        d_step_logits = self._attention * d_logits
        d_attention_scores = d_step_logits * (self._votes - self._pooled)
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "bias")
        }
        grads["output"] = np.einsum("thw,tw->h", self._states, d_step_logits)
        grads["attention"] = np.einsum("thw,tw->h", self._states, d_attention_scores)
        grads["output_bias"] = d_logits.sum(keepdims=True)
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_attention_scores[:, None]

        d_inputs, d_state = np.empty_like(self._inputs), 0
        for step, (prev_state, update, reset, h_term, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :size], d_states[-1 - step, size:]]
            )
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * h_term * reset * (1 - reset)
            d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            grads["input"] += d_x_proj @ self._inputs[step]
            grads["recurrent"] += d_h_proj @ prev_state.mT
            grads["bias"] += d_x_proj.sum(axis=2, keepdims=True)
            d_inputs[step] = d_x_proj.mT @ weights["input"]
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj
        return grads, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the default decay rates. Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = dict.fromkeys(weights, 0.0)
        self._squares = dict.fromkeys(weights, 0.0)
        self._steps = 0

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * grad
            self._squares[name] = 0.999 * self._squares[name] + 0.001 * grad**2
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )

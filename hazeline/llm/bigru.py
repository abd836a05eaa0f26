"""A NumPy implementation of a bidirectional GRU with attention pooling and backpropagation.

Arrays stack both directions along one axis and batch windows along the last, so each time step is
a few large matrix operations.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_MASKED_ENERGY = np.float32(-1e9)


class _StepCache(NamedTuple):
    inputs: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. `head` maps a hidden state to an attention energy and a logit."""
    shapes = {
        "input": (3 * n_hidden, n_inputs),
        "recurrent": (3 * n_hidden, n_hidden),
        "head": (2, n_hidden),
    }
    weights = {name: rng.normal(0, s[1] ** -0.5, (2, *s)) for name, s in shapes.items()}
    weights |= {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return attention energies and logits `[2, step, window]` for `inputs[step, window, feature]`.

    If `tape` is given, the activations needed by `backward` are appended to it.
    """
    n_steps, n_windows, _ = inputs.shape
    n_hidden = weights["head"].shape[2]
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    outputs = np.zeros((2, n_steps, n_windows), inputs.dtype)
    for step in range(n_steps):
        x = inputs[[step, -1 - step]].swapaxes(1, 2)
        prev_state = state
        x_proj = weights["input"] @ x
        h_proj = weights["recurrent"] @ prev_state
        x_proj += weights["gate_bias"]
        gates = sigmoid(x_proj[:, n_hidden:] + h_proj[:, n_hidden:])
        h_proj = h_proj[:, :n_hidden]
        candidate = np.tanh(x_proj[:, :n_hidden] + gates[:, :n_hidden] * h_proj)
        state = candidate + gates[:, n_hidden:] * (prev_state - candidate)
        out_fwd, out_rev = weights["head"] @ state
        outputs[:, step] += out_fwd
        outputs[:, -1 - step] += out_rev
        if tape is not None:
            tape.append(_StepCache(x, prev_state, gates, h_proj, candidate, state))
    return outputs


def backward(
    weights: Weights, tape: list, d_outputs: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the output gradients of `forward` and return the weight and input gradients."""
    n_hidden = weights["head"].shape[2]
    n_inputs = weights["input"].shape[2]
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    d_inputs = np.zeros((*d_outputs.shape[1:], n_inputs), d_outputs.dtype)
    d_state = np.zeros_like(tape[0].state)
    for step in reversed(range(len(tape))):
        x, prev_state, gates, h_proj, candidate, state = tape[step]
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        d_step_outputs = d_outputs[:, [step, -1 - step]].swapaxes(0, 1)
        d_state = d_state + weights["head"].swapaxes(1, 2) @ d_step_outputs

        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_gates = np.concatenate(
            [d_candidate * h_proj, d_state * (prev_state - candidate)], axis=1
        )
        d_gates *= gates * (1 - gates)
        d_x_proj = np.concatenate([d_candidate, d_gates], axis=1)
        d_h_proj = np.concatenate([d_candidate * reset, d_gates], axis=1)

        gradients["head"] += d_step_outputs @ state.swapaxes(1, 2)
        gradients["input"] += d_x_proj @ x.swapaxes(1, 2)
        gradients["recurrent"] += d_h_proj @ prev_state.swapaxes(1, 2)
        gradients["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
        d_x_fwd, d_x_rev = d_x_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_x_fwd
        d_inputs[-1 - step] += d_x_rev
        d_state = d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_h_proj
    return gradients, d_inputs


def pool(
    outputs: np.ndarray, mask: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's attention-weighted mean logit over all its windows, and its gradients.

    `counts` gives the number of consecutive windows per text; `mask` is False for padding.
    """
    starts = np.cumsum(counts) - counts
    energies = np.where(mask, outputs[0], _MASKED_ENERGY)
    logits = outputs[1]
    max_energy = np.maximum.reduceat(energies.max(axis=0), starts)
    # Clamp the exponent to avoid subnormal weights, on which arithmetic is very slow.
    attention = np.exp(np.maximum(energies - np.repeat(max_energy, counts), -30)) * mask
    attention /= np.repeat(np.add.reduceat(attention.sum(axis=0), starts), counts)
    means = np.add.reduceat((attention * logits).sum(axis=0), starts)
    return means, np.stack([attention * (logits - np.repeat(means, counts)), attention])


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step with the given learning rate."""
        self._steps += 1
        bias_correction = np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            m, v = self._moments[name]
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            self._weights[name] -= (
                learning_rate * bias_correction * m / (np.sqrt(v) + 1e-8)
            )

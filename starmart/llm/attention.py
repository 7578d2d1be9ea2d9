"""A small network that scores a bag of feature vectors, trained on bag-level labels.

Each instance is encoded as h = tanh(xW + b). Gated attention gives it a weight proportional to
exp(w . (tanh(hV) * sigmoid(hU))), and a logistic unit scores the weighted mean of the encodings
(Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018).
"""

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sigmoid,
)

_ENCODING, _ATTENTION = 24, 12
# A mini-batch has up to `_BAGS_PER_STEP` bags, or fewer once it reaches `_INSTANCES_PER_STEP`.
_STEPS = 1200
_BAGS_PER_STEP = 48
_INSTANCES_PER_STEP = 1024
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4
_MOMENTUM, _SMOOTHING = 0.9, 0.999


class Bags(NamedTuple):
    """One row of `features` per instance, and the `offsets` of the bags. No bag is empty."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Bags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


class Weights(NamedTuple):
    """The parameters of the network, or a gradient with respect to them."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. The first four are per instance, and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, so that attention starts out nearly uniform."""
    gated_shape = _ENCODING, _ATTENTION
    shapes = (
        (n_features, _ENCODING),
        _ENCODING,
        gated_shape,
        gated_shape,
        _ATTENTION,
        _ENCODING,
        1,
    )
    return Weights(*(rng.normal(0, 0.05, shape) for shape in shapes))


def forward(weights: Weights, bags: Bags) -> Activations:
    """Run the forward pass, returning the bag scores and intermediate activations."""
    starts = bags.offsets[:-1]
    bag_indices = offsets_to_parent_indices(bags.offsets)
    encoded = np.tanh(bags.features @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = sigmoid(encoded @ weights.gate)
    attn_logits = (content * gate) @ weights.attention
    attention = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_indices]
    )
    attention /= np.add.reduceat(attention, starts)[bag_indices]
    pooled = np.add.reduceat(encoded * attention[:, None], starts)
    score = sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, content, gate, attention, pooled, score)


def compute_gradient(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss between bag scores and labels."""
    encoded, content, gate, attention, pooled, score = forward(weights, bags)
    bag_indices = offsets_to_parent_indices(bags.offsets)
    d_logit = (score - labels) / len(labels)
    weighted_d_logit = d_logit[bag_indices] * attention
    d_attn_logits = weighted_d_logit * (
        (encoded - pooled[bag_indices]) @ weights.output
    )
    d_gated = np.outer(d_attn_logits, weights.attention) * gate
    d_content = d_gated * (1 - content**2)
    d_gate = d_gated * content * (1 - gate)
    d_encoded = np.outer(weighted_d_logit, weights.output)
    d_encoded += d_content @ weights.content.T + d_gate @ weights.gate.T
    d_encoded *= 1 - encoded**2
    return Weights(
        encoder=bags.features.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=d_attn_logits @ (content * gate),
        output=d_logit @ pooled,
        output_bias=d_logit.sum(keepdims=True),
    )


def train(bags: Bags, labels: np.ndarray) -> Weights:
    """Fit the network with Adam. Training is deterministic.

    If no label is 0, every score is 1. Otherwise, if all labels are 0, every score is 0.
    """
    rng = np.random.default_rng(0)
    weights = init_weights(bags.features.shape[1], rng)
    if labels.all() or not labels.any():
        return weights._replace(
            output_bias=np.array([np.inf if labels.all() else -np.inf])
        )
    feature_mean = bags.features.mean(axis=0, dtype=np.float64)
    bag_sizes = np.diff(bags.offsets)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_idx = rng.choice(
            len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False
        )
        batch_idx = batch_idx[
            lengths_to_offsets(bag_sizes[batch_idx])[:-1] < _INSTANCES_PER_STEP
        ]
        features, offsets = bags.take(batch_idx)
        grads = compute_gradient(
            weights, Bags(features - feature_mean, offsets), labels[batch_idx]
        )
        step_size = _LEARNING_RATE * (1 - step / _STEPS)
        step_size *= np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            grad += _WEIGHT_DECAY * param
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SMOOTHING) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights._replace(
        encoder_bias=weights.encoder_bias - feature_mean @ weights.encoder
    )

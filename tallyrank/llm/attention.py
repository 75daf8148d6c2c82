"""Gated-attention classifier for bags of passages.

Only the bags are labelled. The network encodes each passage, computes its attention weight,
and scores the weighted mean of the encodings (Ilse, Tomczak and Welling, "Attention-based Deep
Multiple Instance Learning", 2018).
"""

from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

import numpy as np

from tallyrank.llm.batches import offsets_to_group_ids
from tallyrank.llm.passages import Bags

_ENCODING_SIZE, _ATTENTION_SIZE = 16, 8
# Features are ratios that vary on the order of 0.1. Scaling them lets the weights stay near 1.
_FEATURE_SCALE = 4.0
_STEPS = 600
_BAGS_PER_STEP = 128
_LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Layer activations. ``pooled`` and ``scores`` are per bag; the rest are per passage."""

    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated-attention model, defined by its weights and the training feature means (``centre``)."""

    centre: np.ndarray
    weights: Weights

    @classmethod
    def from_bytes(cls, data: bytes) -> "GatedAttention":
        feature_means, *weights = np.load(BytesIO(data)).values()
        return cls(feature_means, Weights(*weights))

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy archive."""
        buffer = BytesIO()
        np.savez(buffer, self.centre, *self.weights)
        return buffer.getvalue()

    def forward(self, bags: Bags) -> Activations:
        w = self.weights
        bag_starts = bags.bounds[:-1]
        bag_ids = offsets_to_group_ids(bags.bounds)
        inputs = (bags.features - self.centre) * _FEATURE_SCALE
        encodings = np.tanh(inputs @ w.encoder + w.encoder_bias)
        content = np.tanh(encodings @ w.content)
        gate = _sigmoid(encodings @ w.gate)
        logits = (content * gate) @ w.attention
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        scores = _sigmoid(pooled @ w.output + w.output_bias)
        return Activations(inputs, encodings, content, gate, attention, pooled, scores)

    def gradient(self, bags: Bags, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss with respect to the weights."""
        w = self.weights
        bag_ids = offsets_to_group_ids(bags.bounds)
        activations = self.forward(bags)
        errors = (activations.scores - labels) / len(labels)
        weighted_errors = activations.attention * errors[bag_ids]
        grad_logits = weighted_errors * (
            (activations.encodings - activations.pooled[bag_ids]) @ w.output
        )
        grad_product = grad_logits[:, None] * w.attention
        grad_content = grad_product * activations.gate * (1 - activations.content**2)
        grad_gate = (
            grad_product
            * activations.content
            * activations.gate
            * (1 - activations.gate)
        )
        grad_encodings = (
            weighted_errors[:, None] * w.output
            + grad_content @ w.content.T
            + grad_gate @ w.gate.T
        )
        grad_encoder = grad_encodings * (1 - activations.encodings**2)
        return Weights(
            encoder=activations.inputs.T @ grad_encoder,
            encoder_bias=grad_encoder.sum(axis=0),
            content=activations.encodings.T @ grad_content,
            gate=activations.encodings.T @ grad_gate,
            attention=(activations.content * activations.gate).T @ grad_logits,
            output=activations.pooled.T @ errors,
            output_bias=errors.sum(keepdims=True),
        )


def fit_attention(bags: Bags, labels: np.ndarray, seed: int = 0) -> GatedAttention:
    """Train the model with Adam, using one label in [0, 1] per bag.

    A standard normal prior on the weights (L2 regularization) limits overfitting to noisy labels.
    """
    rng = np.random.default_rng(seed)
    feature_means = bags.features.mean(axis=0, dtype=np.float64)
    model = GatedAttention(feature_means, _init_weights(len(feature_means), rng))
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in model.weights
    ]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=min(_BAGS_PER_STEP, len(labels)))
        gradients = model.gradient(bags.take(batch_indices), labels[batch_indices])
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
        for weight, loss_grad, (first_moment, second_moment) in zip(
            model.weights, gradients, moments
        ):
            grad = loss_grad + weight / len(labels)
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def sample_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return Weights(
        encoder=sample_weights(num_features, _ENCODING_SIZE),
        encoder_bias=np.zeros(_ENCODING_SIZE),
        content=sample_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        gate=sample_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        attention=sample_weights(_ATTENTION_SIZE),
        output=sample_weights(_ENCODING_SIZE),
        output_bias=np.zeros(1),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

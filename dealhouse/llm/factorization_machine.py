"""A second-order factorisation machine for binary classification (Rendle, ICDM 2010).

Two features interact through the dot product of their factor vectors. The sum over all pairs equals half of
``|sum of x_i v_i|^2 - sum of |x_i v_i|^2``, so the cost per row is linear in its number of non-zero features.
"""

from typing import NamedTuple

import numpy as np

from dealhouse.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)


class SparseRows(NamedTuple):
    """Rows in CSR format. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` and must have at least one entry."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


class FactorizationMachine(NamedTuple):
    """Model parameters: a global bias, plus a linear weight and a latent factor vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _forward_pass(self, rows)[0]


class TrainingConfig(NamedTuple):
    """Settings for ``steps`` mini-batches of AdaGrad on the logistic loss, with an L2 ``penalty`` on active features."""

    rank: int = 8
    steps: int = 400
    batch_rows: int = 64
    learning_rate: float = 0.3
    penalty: float = 1e-3
    seed: int = 0


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model over ``num_features`` features. If there are no labels, it predicts 0.5 for every row."""
    rng = np.random.default_rng(config.seed)
    parameters = np.zeros((num_features, 1 + config.rank), np.float32)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = FactorizationMachine(bias, parameters[:, 0], parameters[:, 1:])
    seen_features = np.flatnonzero(np.bincount(rows.features, minlength=num_features))
    parameters[seen_features, 1:] = rng.normal(
        0, 0.05, (len(seen_features), config.rank)
    )
    # Initialise the AdaGrad accumulator above zero so that a rare word's first update is not a full-size step.
    squared_grad_sums = np.ones_like(parameters)

    for _ in range(config.steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=config.batch_rows)
        batch = rows.take(batch_indices)
        gradients = (
            _compute_gradients(model, batch, labels[batch_indices])
            + config.penalty * parameters[batch.features]
        )
        order = np.argsort(batch.features)
        run_starts = np.flatnonzero(run_start_mask(batch.features[order]))
        active_features = batch.features[order[run_starts]]
        feature_grads = np.add.reduceat(gradients[order], run_starts)
        squared_grad_sums[active_features] += feature_grads**2
        parameters[active_features] -= (
            config.learning_rate
            * feature_grads
            / np.sqrt(squared_grad_sums[active_features])
        )
    return FactorizationMachine(bias, model.weights.copy(), model.factors.copy())


def _forward_pass(
    model: FactorizationMachine, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probabilities, each entry's scaled factors ``x_i v_i``, and the per-row sums of those factors."""
    scaled_factors = model.factors[rows.features] * rows.values[:, None]
    factor_sums = np.add.reduceat(scaled_factors, rows.offsets[:-1])
    entry_terms = (
        model.weights[rows.features] * rows.values
        - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
    )
    logits = (
        model.bias
        + np.add.reduceat(entry_terms, rows.offsets[:-1])
        + np.einsum("ij,ij->i", factor_sums, factor_sums) / 2
    )
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, scaled_factors, factor_sums


def _compute_gradients(
    model: FactorizationMachine, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Compute each entry's loss gradient with respect to its feature's weight and factors."""
    probabilities, scaled_factors, factor_sums = _forward_pass(model, rows)
    row_indices = offsets_to_parent_indices(rows.offsets)
    weight_grads = (
        (probabilities - labels).astype(np.float32)[row_indices] * rows.values
    )[:, None]
    return np.hstack(
        [weight_grads, weight_grads * (factor_sums[row_indices] - scaled_factors)]
    )

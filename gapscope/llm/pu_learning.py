"""Positive-unlabelled (PU) learning: train a linear classifier from trusted positives and unlabelled rows.

If a fraction ``prior`` of the unlabelled rows is positive, the negative-class risk can be estimated without negative
labels: it is the loss of classifying all unlabelled rows as negative, minus ``prior`` times that loss on the positives.
A flexible model can push this estimate below zero by overfitting, so it is clipped at zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017):

    risk = prior * loss(positives as positive)
           + max(0, loss(unlabelled as negative) - prior * loss(positives as negative))

With the logistic loss this is the maximum of two convex functions, so Newton's method converges in about ten passes.
Each pass scans all rows and returns only fixed-size aggregates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from gapscope.functions.arrays import to_matrix
from gapscope.operators.passes import CachedBlocks

MAX_PASSES = 40

_TOLERANCE = 1e-5
_MIN_PENALTY = 1e-3
_DISTANCE_EDGES = np.geomspace(0.1, 1e4, 256)


@dataclass(frozen=True)
class LinearModel:
    """The fitted ``weights`` and ``bias``, and the positive class prior used in training."""

    weights: tuple[float, ...]
    bias: float
    prior: float | None

    def score(self, features_col: str) -> Column:
        """Return the positive-class probability for the feature vector in ``features_col``."""
        logit = sum(
            (col(features_col)[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.bias),
        )
        return 1 / (1 + exp(-logit))


def fit_positive_unlabelled(rows: DataFrame, prior: float | None = None) -> LinearModel:
    """Fit a model on ``features, is_trusted``. All rows, trusted or not, form the unlabelled set.

    The trusted rows must be a random sample of the positives. ``prior`` is estimated if omitted. With no trusted rows,
    training is skipped and every score is 0.5. ``rows`` is read again if an executor is lost, so checkpoint it.
    """
    with CachedBlocks(rows.select("features", "is_trusted"), _as_arrays) as blocks:
        moments = blocks.fold(_compute_moments)
        if not moments or not moments["trusted"][0, 0]:
            return LinearModel((), 0.0, prior)
        scaling = _build_scaling_matrix(moments)
        prior = prior or _estimate_prior(
            **blocks.fold(partial(_compute_distance_histograms, scaling=scaling))
        )
        n_trusted = moments["trusted"][0, 0]
        n_rows = moments["all"][0, 0]
        weights = scaling @ _minimise_risk(
            blocks,
            scaling,
            prior / n_trusted,
            1 / n_rows,
            _regularisation_strength(n_trusted),
        )
    return LinearModel(tuple(weights[1:].tolist()), float(weights[0]), prior)


def _as_arrays(rows: pa.Table) -> dict:
    features = np.column_stack([np.ones(len(rows)), to_matrix(rows["features"])])
    return {"all": features, "trusted": features[rows["is_trusted"].to_numpy()]}


def _compute_moments(block: dict) -> dict:
    return {
        name: np.stack([rows.sum(axis=0), np.square(rows).sum(axis=0)])
        for name, rows in block.items()
    }


def _build_scaling_matrix(moments: dict) -> np.ndarray:
    """Build the matrix that standardises features by the mean and standard deviation of the positives.

    After scaling, separating the negatives needs only small weights, while fitting sampling noise between the two
    samples needs large ones, which regularisation suppresses.
    """
    (means, squares), (all_means, all_squares) = (
        sums / sums[0, 0] for sums in (moments["trusted"], moments["all"])
    )
    variances = np.maximum(squares - means**2, 0.01 * (all_squares - all_means**2))
    scales = np.where(variances > 1e-12, variances, np.inf) ** -0.5
    scaling = np.diag(scales)
    scaling[0] = [1, *(-means * scales)[1:]]
    return scaling


def _regularisation_strength(n_trusted: float) -> float:
    """Return the L2 penalty, which, like sampling noise, shrinks with the square root of the sample size."""
    return max(_MIN_PENALTY, 0.5 / math.sqrt(n_trusted))


def _compute_distance_histograms(block: dict, scaling: np.ndarray) -> dict:
    distances = {
        name: np.abs(rows @ scaling[:, 1:]).max(axis=1, initial=0)
        for name, rows in block.items()
    }
    bins = {
        name: np.digitize(values, _DISTANCE_EDGES) for name, values in distances.items()
    }
    return {
        f"{name}_counts": np.bincount(bins[name], minlength=len(_DISTANCE_EDGES) + 1)
        for name in bins
    }


def _estimate_prior(all_counts: np.ndarray, trusted_counts: np.ndarray) -> float:
    """Estimate the prior by best-bin estimation (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).

    In a region without negatives, the fraction of all rows equals the prior times the fraction of positives. Among the
    boxes centred on the positive mean, use the one with the lowest upper confidence bound on that ratio.
    """
    n_rows = all_counts.sum()
    n_trusted = trusted_counts.sum()
    has_trusted = trusted_counts.cumsum() > 0
    all_cdf = all_counts.cumsum()[has_trusted] / n_rows
    trusted_cdf = trusted_counts.cumsum()[has_trusted] / n_trusted
    margin = math.sqrt(math.log(40) / 2) * (n_rows**-0.5 + n_trusted**-0.5)
    best_bin = np.argmin((all_cdf + margin) / trusted_cdf)
    return float(all_cdf[best_bin] / trusted_cdf[best_bin])


def _loss_and_derivatives(
    rows: np.ndarray, weights: np.ndarray, sign: int
) -> np.ndarray:
    """Return the summed loss ``log(1 + exp(sign * logit))``, its gradient and its Hessian as one flat array."""
    logits = sign * (rows @ weights)
    losses = np.logaddexp(0, logits)
    probs = np.exp(logits - losses)
    return np.concatenate(
        [
            [losses.sum()],
            sign * probs @ rows,
            ((rows.T * (probs * (1 - probs))) @ rows).ravel(),
        ]
    )


def _compute_risk_terms(
    block: dict,
    scaling: np.ndarray,
    weights: np.ndarray,
    per_trusted: float,
    per_row: float,
) -> np.ndarray:
    """Return this block's contribution to the positive and estimated negative risks, with gradients and Hessians."""
    rows = block["all"] @ scaling
    trusted = block["trusted"] @ scaling
    negative_risk = per_row * _loss_and_derivatives(
        rows, weights, 1
    ) - per_trusted * _loss_and_derivatives(trusted, weights, 1)
    return np.stack(
        [per_trusted * _loss_and_derivatives(trusted, weights, -1), negative_risk]
    )


def _minimise_risk(
    blocks: CachedBlocks,
    scaling: np.ndarray,
    per_trusted: float,
    per_row: float,
    penalty: float,
) -> np.ndarray:
    """Minimise the regularised risk using Newton's method with step halving. The bias is only weakly regularised."""
    penalties = penalty * np.array([0.01] + [1.0] * (len(scaling) - 1))
    weights = np.zeros(len(scaling))
    step = np.zeros(len(scaling))
    best_objective = math.inf
    for _ in range(MAX_PASSES):
        candidate = weights + step
        risks = blocks.fold(
            partial(
                _compute_risk_terms,
                scaling=scaling,
                weights=candidate,
                per_trusted=per_trusted,
                per_row=per_row,
            )
        )
        objective = risks[0, 0] + max(0, risks[1, 0]) + penalties @ candidate**2 / 2
        if abs(objective - best_objective) < _TOLERANCE:
            break
        if objective < best_objective:
            weights = candidate
            best_objective = objective
            step = _newton_step(risks, candidate, penalties)
        else:
            step = step / 2
    return weights


def _newton_step(
    risks: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the quadratic approximation of the clipped risk.

    ``max(0, r)`` is the maximum of ``multiplier * r`` over multipliers in [0, 1]. Bisection finds the multiplier whose
    step makes the negative-class risk zero, or converges to a bound if there is none.
    """
    n, low, high = len(weights), 0.0, 1.0
    gradients = risks[:, 1 : n + 1]
    hessians = risks[:, n + 1 :].reshape(2, n, n)
    for _ in range(30):
        multiplier = (low + high) / 2
        gradient = gradients[0] + multiplier * gradients[1] + penalties * weights
        step = -np.linalg.solve(
            hessians[0] + multiplier * hessians[1] + np.diag(penalties), gradient
        )
        negative_risk = (
            risks[1, 0] + gradients[1] @ step + step @ hessians[1] @ step / 2
        )
        low, high = (multiplier, high) if negative_risk > 0 else (low, multiplier)
    return step

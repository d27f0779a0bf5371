"""Fit many small logistic regressions in shared passes over the data.

MLlib fits one model per job. Here each row has a zero-based `model` index, an `outcome`, an
`offset` in log-odds and an array of `terms`. Each Newton step is one aggregation that returns a
gradient and a Hessian per model, so the result size depends on the number of terms, not of rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp

from closecall.functions.literals import typed_literal
from closecall.models.solvers import minimise_ridge_newton

# Shrinks the coefficients towards 0, where a model predicts from its offset alone. It suits terms
# of roughly unit scale and keeps a model with little data close to the market's own forecast.
L2_PENALTY = 4.0

# Newton's method converges quadratically: after a step this small, the error is about its square.
_CONVERGENCE_TOLERANCE = 1e-3

# Rounding removes floating-point noise caused by summation order, so that fits are reproducible.
_DECIMALS = 8


def _linear_predictor(
    coefficients: np.ndarray, model_id: Column, terms: Column
) -> Column:
    model_coefficients = typed_literal(coefficients.tolist(), "array<array<double>>")[
        model_id
    ]
    return sum(
        (model_coefficients[i] * terms[i] for i in range(coefficients.shape[1])),
        col("offset"),
    )


def predict_probability(
    coefficients: np.ndarray, model_id: Column, terms: Column
) -> Column:
    """Return the probability of outcome 1 under `model_id`, given `terms` and the row's `offset`."""
    return 1 / (1 + exp(-_linear_predictor(coefficients, model_id, terms)))


def fit(
    train_df: DataFrame, n_models: int, n_terms: int, penalty: float = L2_PENALTY
) -> np.ndarray:
    """Fit all models and return one row of coefficients each; zeros for a model with no data.

    `train_df` is scanned several times, so it should be cached or checkpointed.
    """
    upper_indices = np.triu_indices(n_terms)
    log_loss_expr = "greatest(z, 0) - z * outcome + log1p(exp(-abs(z)))"
    gradient_exprs = [f"(p - outcome) * terms[{i}]" for i in range(n_terms)]
    hessian_exprs = [
        f"p * (1 - p) * terms[{i}] * terms[{j}]"
        for i, j in zip(*upper_indices, strict=True)
    ]
    sums = array(
        *[
            F.expr(f"sum({expr})")
            for expr in (log_loss_expr, *gradient_exprs, *hessian_exprs)
        ]
    )

    def objective(
        coefficients: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scored_df = train_df.withColumn(
            "z", _linear_predictor(coefficients, col("model"), col("terms"))
        )
        per_model_df = (
            scored_df.withColumn("p", F.expr("1 / (1 + exp(-z))"))
            .groupBy("model")
            .agg(sums)
        )
        totals = np.zeros((n_models, 1 + len(gradient_exprs) + len(hessian_exprs)))
        for model_id, values in per_model_df.collect():
            totals[model_id] = values
        hessian = np.zeros((n_models, n_terms, n_terms))
        hessian[:, *upper_indices] = hessian[:, *upper_indices[::-1]] = totals[
            :, 1 + n_terms :
        ]
        return totals[:, 0], totals[:, 1 : 1 + n_terms], hessian

    return minimise_ridge_newton(
        objective, (n_models, n_terms), penalty, _CONVERGENCE_TOLERANCE
    ).round(_DECIMALS)

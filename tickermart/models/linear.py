"""Multi-target least squares regression, fitted in one aggregation and applied as native column expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ridge regularization strength, as a number of pseudo-observations with zero effect. Shrinking coefficients
# toward 0 stabilizes fits on small samples and is negligible on large ones.
_PRIOR_ROWS = 5


def fit_linear(
    train_df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> dict[str, Column]:
    """Regress each target on the features and an intercept, and return a prediction expression per target.

    Null features are treated as 0, and an empty training set yields predictions of 0, so features and
    targets should be expressed as deviations from a sensible default. Values must be finite.
    """
    terms = ["1D", *(f"coalesce({feature}, 0D)" for feature in features)]
    columns = [*terms, *targets]
    indices = [
        (row, column)
        for row in range(len(terms))
        for column in range(row, len(columns))
    ]
    sums = ", ".join(
        f"coalesce(sum({terms[row]} * {columns[column]}), 0D)"
        for row, column in indices
    )
    moments = np.zeros((len(terms), len(columns)))
    moments[tuple(zip(*indices, strict=True))] = train_df.selectExpr(
        f"array({sums})"
    ).first()[0]

    gram_upper, cross_products = np.hsplit(moments, [len(terms)])
    gram = gram_upper + np.triu(gram_upper, 1).T
    ridge = np.diag(np.diag(gram)) * _PRIOR_ROWS / max(gram[0, 0], 1)
    weights = np.linalg.lstsq(gram + ridge, cross_products, rcond=None)[0]
    return {
        target: F.expr(
            " + ".join(
                f"{weight!r}D * {term}"
                for weight, term in zip(target_weights, terms, strict=True)
            )
        )
        for target, target_weights in zip(targets, weights.T.tolist(), strict=True)
    }

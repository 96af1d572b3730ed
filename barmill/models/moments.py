"""Means, covariances and least squares from a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def compute_gram_matrix(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Return the Gram matrix of the SQL expressions in ``terms``: their pairwise products summed over all rows."""
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.selectExpr(
        *(f"sum(double({terms[i]}) * ({terms[j]}))" for i, j in pairs)
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums):
        gram[i, j] = gram[j, i] = total or 0.0
    return gram


def fit_linear(
    df: DataFrame, target: str, prior: Mapping[str, float], prior_rows: float = 1.0
) -> dict[str, float]:
    """Fit least-squares weights for the terms in ``prior``, regularised towards their prior values.

    The prior carries the weight of about ``prior_rows`` rows. This handles collinear terms and
    gives a sensible model when there is little or no training data.
    """
    augmented_gram = compute_gram_matrix(df, ["1", *prior, target])
    row_count = augmented_gram[0, 0]
    gram = augmented_gram[1:-1, 1:-1]
    moment = augmented_gram[1:-1, -1]
    penalty = prior_rows * np.diag(gram) / max(row_count, 1)
    penalty[penalty == 0] = 1
    weights = np.linalg.solve(
        gram + np.diag(penalty), moment + penalty * np.array(list(prior.values()))
    )
    return dict(zip(prior, weights.tolist()))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return a linear model's prediction as a column expression."""
    return expr(
        " + ".join(f"{float(weight)!r}D * ({term})" for term, weight in weights.items())
    )

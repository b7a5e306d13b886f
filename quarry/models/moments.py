"""Ridge regressions from sums of products.

The normal equations of a linear model need only sums over rows, and sums add up: those
of all files but one are the total minus the sums of that file.  So the rows are read
once, however many models are fitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Ridge:
    """``mean_label`` predicts without features; ``levels`` are added for the row's level, if it is known."""

    means: list[float]
    weights: list[float]
    levels: dict[str, float]
    intercept: float
    mean_label: float


def sums_of_products(rows: DataFrame, groups: Sequence[str], numbers: Sequence[str], label: str) -> DataFrame:
    """Per group: ``products``, the sums of all products of two of [1, numbers, missing flags, label].

    A missing number (null or NaN) counts as 0 and sets its flag, so that any value can be
    filled in later.  Rows without a label are left out.
    """
    known = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in numbers]
    values = [F.lit(1.0), *[F.coalesce(v, F.lit(0.0)) for v in known], *[v.isNull().cast("double") for v in known],
              F.col(label).cast("double")]
    named = rows.where(F.col(label).isNotNull()).select(*groups, *[v.alias(f"_{i}") for i, v in enumerate(values)])
    products = [F.sum(F.col(f"_{i}") * F.col(f"_{j}")) for i in range(len(values)) for j in range(i + 1)]
    return named.groupBy(*groups).agg(F.array(*products).alias("products"))


def as_matrix(products: Sequence[float]) -> np.ndarray:
    """The symmetric matrix of one group's sums."""
    size = int((2 * len(products)) ** 0.5)
    lower = np.zeros((size, size))
    lower[np.tril_indices(size)] = products
    return lower + np.tril(lower, -1).T


def ridge_from_sums(sums: dict[str | None, np.ndarray], alpha: float) -> Ridge:
    """Minimise sum((y - c - x b)^2) + alpha ||b||^2 over the rows behind ``sums``, one matrix per level.

    Missing numbers take the mean of the others, or 0 if there are none.  Each level but
    null has an indicator.
    """
    total = sum(sums.values())
    n, k = total[0, 0], (len(total) - 2) // 2
    present = n - total[0, 1 + k:-1]
    means = np.divide(total[0, 1:1 + k], present, out=np.zeros(k), where=present > 0)
    filled = np.zeros((k + 2, len(total)))
    filled[0, 0] = filled[-1, -1] = 1
    filled[range(1, k + 1), range(1, k + 1)] = 1
    filled[range(1, k + 1), range(k + 1, 2 * k + 1)] = means
    levels = sorted(level for level, own in sums.items() if level is not None and own[0, 0] > 0)
    # Order of the columns below: numbers, label, level indicators.
    own = np.array([filled @ sums[level][:, 0] for level in levels]).reshape(-1, k + 2)
    products = np.block([[(filled @ total @ filled.T)[1:, 1:], own[:, 1:].T], [own[:, 1:], np.diag(own[:, 0])]])
    centre = np.append((filled @ total[:, 0])[1:], own[:, 0]) / n
    spread = products - n * np.outer(centre, centre)
    x = [i for i in range(len(centre)) if i != k]
    weights = np.linalg.solve(spread[np.ix_(x, x)] + alpha * np.eye(len(x)), spread[x, k])
    return Ridge(means.tolist(), weights[:k].tolist(), dict(zip(levels, weights[k:].tolist())),
                 float(centre[k] - centre[x] @ weights), float(centre[k]))


def models_without_own_group(sums: dict[tuple[str, str | None], np.ndarray], alpha: float) -> dict[str, Ridge | None]:
    """For each group of (group, level) sums, the model of all other groups; None if there is no other row."""
    total: dict[str | None, np.ndarray] = {}
    for (_, level), own in sums.items():
        total[level] = total.get(level, 0) + own
    models = {}
    for group in {group for group, _ in sums}:
        rest = {level: whole - sums.get((group, level), 0) for level, whole in total.items()}
        models[group] = ridge_from_sums(rest, alpha) if sum(own[0, 0] for own in rest.values()) > 0 else None
    return models

"""Linear models on standardized features: least squares, ridge and lasso.

All three depend on the data only through the R factor of its QR decomposition. Each task factorizes
its own partition and the factors are merged, in a single pass for the whole table or for all folds
at once. The reduced system has one row per feature. Unlike a covariance matrix, the R factor stays
numerically stable with extreme price outliers. It is also exact for constant and collinear
features, where MLlib falls back to an iterative solver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from formulint.functions.constants import double_literal
from formulint.models.features import FEATURES, LABEL
from formulint.runtime import register_module_by_value

RIDGE_PENALTY = 1.0
LASSO_PENALTY = 0.01

# Rounding error that an exactly collinear column can leave, relative to the column norms.
_ROUNDING_TOLERANCE = 64 * np.finfo(float).eps
_LASSO_MAX_SWEEPS = 100_000
# KKT violation thresholds: the lasso stops at the first, and fails if it ends above the second.
_LASSO_AIM, _LASSO_TOLERANCE = 1e-11, 1e-6
_MAX_FACTORING_TASKS = 4096


class NotConvergedError(ArithmeticError):
    """Raised when a solver fails to converge."""


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear fit: row count, column minima and maxima, and R factor.

    The factor's columns are the intercept (a constant 1), the features and the label, in order.
    """

    features: tuple[str, ...]
    count: int
    low: np.ndarray
    high: np.ndarray
    factor: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two disjoint sets of rows."""
        return Moments(
            self.features,
            self.count + other.count,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            np.linalg.qr(np.vstack([self.factor, other.factor]), mode="r"),
        )

    @property
    def mean(self) -> np.ndarray:
        """The mean of each feature and of the label."""
        return self.factor[0, 1:] / self.factor[0, 0]

    @property
    def spread(self) -> np.ndarray:
        """A matrix ``S`` such that ``S.T @ S`` is the population covariance."""
        return self.factor[1:, 1:] / np.sqrt(self.count)


def compute_group_moments(
    df: DataFrame,
    group_col: Column,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> dict[int, Moments]:
    """Compute moments per low-cardinality integer key, such as a fold. Values must not be null."""
    feature_names = tuple(features)

    def merge(acc: dict[int, Moments], key: int, partial: Moments) -> None:
        acc[key] = acc[key] + partial if key in acc else partial

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials: dict[int, Moments] = {}
        for batch in batches:
            keys, *columns = (column.to_numpy() for column in batch.columns)
            for key in np.unique(keys).tolist():
                rows = np.column_stack([column[keys == key] for column in columns])
                factor = np.linalg.qr(
                    np.column_stack([np.ones(len(rows)), rows]), mode="r"
                )
                merge(
                    partials,
                    key,
                    Moments(feature_names, len(rows), rows.min(0), rows.max(0), factor),
                )
        for key, partial in partials.items():
            values = (
                key,
                partial.count,
                partial.low,
                partial.high,
                partial.factor.tolist(),
            )
            yield pa.record_batch(
                [[value] for value in values], ["key", "n", "low", "high", "r"]
            )

    schema = "key long, n long, low array<double>, high array<double>, r array<array<double>>"
    numeric_df = df.select(
        group_col, *(col(name).cast("double") for name in (*feature_names, label))
    )
    partials_df = numeric_df.coalesce(_MAX_FACTORING_TASKS).mapInArrow(
        factorize_partition, schema
    )
    moments: dict[int, Moments] = {}
    for key, count, *arrays in partials_df.collect():
        merge(moments, key, Moments(feature_names, count, *map(np.array, arrays)))
    return moments


def compute_moments(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> Moments | None:
    """Compute the moments of all rows, or return None if ``df`` is empty."""
    return compute_group_moments(df, lit(0), features, label).get(0)


@dataclass(frozen=True)
class Scaling:
    """The center and scale used to standardize each feature."""

    features: Sequence[str]
    centres: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, moments: Moments) -> Scaling:
        """Scale to zero mean and unit population variance. Constant features are only centered."""
        has_variance = moments.low < moments.high
        centres = np.where(has_variance, moments.mean, moments.low)
        scales = np.where(has_variance, np.linalg.norm(moments.spread, axis=0), 1.0)
        return cls(moments.features, centres[:-1].tolist(), scales[:-1].tolist())

    def formulas(self) -> dict[str, str]:
        """Return the SQL expression for each scaled feature."""
        return {
            name: f"(`{name}` - {double_literal(centre)}) / {double_literal(scale)}"
            for name, centre, scale in zip(self.features, self.centres, self.scales)
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        return df.withColumns(
            {name: expr(sql) for name, sql in self.formulas().items()}
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: an intercept and one weight per scaled feature."""

    scaling: Scaling
    intercept: float
    weights: Sequence[float]

    def prediction(self) -> Column:
        """Build the prediction expression over the unscaled feature columns."""
        scaled_exprs = self.scaling.formulas().values()
        terms = (
            f"{double_literal(weight)} * ({sql})"
            for weight, sql in zip(self.weights, scaled_exprs)
        )
        return expr(" + ".join([double_literal(self.intercept), *terms]))


def least_squares(moments: Moments) -> LinearFit:
    """Fit ordinary least squares, using the minimum-norm solution if rank deficient."""
    return ridge(moments, penalty=0.0)


def ridge(moments: Moments, penalty: float = RIDGE_PENALTY) -> LinearFit:
    """Minimize the sum of squared errors plus ``penalty`` times the sum of squared weights."""
    design, target = _scaled_system(moments)
    shrinkage = np.sqrt(penalty / moments.count) * np.eye(len(moments.features))
    offsets = (
        np.abs(moments.mean[:-1]) / Scaling.fit(moments).scales * design.any(axis=0)
    )
    system = np.vstack([design, shrinkage]), np.append(target, np.zeros(len(shrinkage)))
    return _build_linear_fit(
        moments,
        np.linalg.lstsq(*system, rcond=_ROUNDING_TOLERANCE * (1 + offsets.max()))[0],
    )


def lasso(moments: Moments, penalty: float = LASSO_PENALTY) -> LinearFit:
    """Minimize half the MSE plus ``penalty`` times the weights' L1 norm, by coordinate descent."""
    design, target = _scaled_system(moments)
    gram, xty = design.T @ design, design.T @ target
    weights = np.zeros(len(xty))
    for _ in range(_LASSO_MAX_SWEEPS):
        for j in np.flatnonzero(np.diag(gram)):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (rho - np.clip(rho, -penalty, penalty)) / gram[j, j]
        neg_gradient = xty - gram @ weights
        subgradient = np.where(
            weights,
            penalty * np.sign(weights),
            np.clip(neg_gradient, -penalty, penalty),
        )
        if (kkt_violation := np.abs(neg_gradient - subgradient).max()) <= _LASSO_AIM:
            break
    if not kkt_violation <= _LASSO_TOLERANCE:
        raise NotConvergedError(
            f"The lasso misses its optimality conditions by {kkt_violation:.2g}"
        )
    return _build_linear_fit(moments, weights)


def _scaled_system(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return a reduced, scaled design matrix and target whose SSE equals the full data's MSE."""
    has_variance = moments.low < moments.high
    scaled = (
        moments.spread * has_variance / np.array([*Scaling.fit(moments).scales, 1.0])
    )
    return scaled[:, :-1], scaled[:, -1]


def _build_linear_fit(moments: Moments, weights: np.ndarray) -> LinearFit:
    weights = np.where(moments.low[:-1] < moments.high[:-1], weights, 0.0)
    return LinearFit(Scaling.fit(moments), float(moments.mean[-1]), weights.tolist())


register_module_by_value(__name__)

"""Linear algebra for mixed models with random intercepts and slopes, as Column expressions.

A fit of `y = intercept + slope * x` depends on a group's data only through seven sufficient
statistics. Integrating out the group's random effects gives seven statistics of the same form,
which are additive across groups. A nested model's likelihood thus takes one `groupBy` per level.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, struct, try_divide

# Sums of products of the constant (1), x and y, and the log-determinant of the data's covariance.
SUM_COLUMNS = ["s_11", "s_1x", "s_xx", "s_1y", "s_xy", "s_yy", "log_det"]


class Line(NamedTuple):
    """An (intercept, slope) vector."""

    intercept: Column
    slope: Column

    def plus(self, other: Line, times: int = 1) -> Line:
        """Return this vector plus `other` scaled by `times`."""
        return Line(
            self.intercept + times * other.intercept, self.slope + times * other.slope
        )

    def dot(self, other: Line) -> Column:
        """Return the dot product with `other`."""
        return self.intercept * other.intercept + self.slope * other.slope


class SymmetricMatrix(NamedTuple):
    """A symmetric 2x2 matrix indexed by intercept and slope."""

    intercept: Column
    cross: Column
    slope: Column

    def determinant(self) -> Column:
        """Return the determinant."""
        return self.intercept * self.slope - self.cross * self.cross

    def adjugate(self) -> SymmetricMatrix:
        """Return the adjugate (inverse times determinant), defined even for singular matrices."""
        return SymmetricMatrix(self.slope, -self.cross, self.intercept)

    def inverse(self) -> SymmetricMatrix:
        """Return the inverse, with null entries if the matrix is singular."""
        return SymmetricMatrix(
            *[try_divide(entry, self.determinant()) for entry in self.adjugate()]
        )

    def rows(self) -> tuple[Line, Line]:
        """Return the two rows, which by symmetry are also the columns."""
        return Line(self.intercept, self.cross), Line(self.cross, self.slope)

    def times(self, vector: Line) -> Line:
        """Return the matrix-vector product."""
        return Line(*[row.dot(vector) for row in self.rows()])

    def between(self, first: Line, second: Line) -> SymmetricMatrix:
        """Return `T M T'`, where M is this matrix and `first` and `second` are the rows of T."""
        pairs = (first, first), (first, second), (second, second)
        return SymmetricMatrix(*[left.dot(self.times(right)) for left, right in pairs])


def pack(value: Line | SymmetricMatrix) -> Column:
    """Pack a vector or matrix into a struct column."""
    return struct(*[entry.alias(field) for field, entry in value._asdict().items()])


def unpack_line(column: str) -> Line:
    """Unpack a struct column into a `Line`."""
    return Line(*[col(column)[field] for field in Line._fields])


def unpack_matrix(column: str) -> SymmetricMatrix:
    """Unpack a struct column into a `SymmetricMatrix`."""
    return SymmetricMatrix(*[col(column)[field] for field in SymmetricMatrix._fields])


def gram_matrix() -> SymmetricMatrix:
    """Return `X'X`, the left-hand side of a row's normal equations."""
    return SymmetricMatrix(col("s_11"), col("s_1x"), col("s_xx"))


def response_vector() -> Line:
    """Return `X'y`, the right-hand side of a row's normal equations."""
    return Line(col("s_1y"), col("s_xy"))


def with_posterior_covariance(
    groups: DataFrame, prior_cov: SymmetricMatrix
) -> DataFrame:
    """Add `gain`, the posterior covariance of each group's random effects.

    Also adds `information`, the ratio of the prior to the posterior determinant. Neither requires
    inverting `prior_cov`, so variances may be 0.
    """
    gram = gram_matrix()
    prior_det = prior_cov.determinant()
    trace = sum(left.dot(right) for left, right in zip(gram.rows(), prior_cov.rows()))
    posterior_cov = [
        (c + prior_det * d) / col("information")
        for c, d in zip(prior_cov, gram.adjugate())
    ]
    det_ratio = 1 + trace + prior_det * gram.determinant()
    return groups.withColumn("information", det_ratio).withColumn(
        "gain", pack(SymmetricMatrix(*posterior_cov))
    )


def integrated_sums() -> list[Column]:
    """Return aggregates of `SUM_COLUMNS` with each group's random effects integrated out.

    Requires the columns added by `with_posterior_covariance`.
    """
    gram = gram_matrix()
    posterior_cov = unpack_matrix("gain")
    fitted = posterior_cov.times(response_vector())
    explained = [
        *posterior_cov.between(*gram.rows()),
        *gram.times(fitted),
        response_vector().dot(fitted),
    ]
    corrections = [*explained, -log("information")]
    return [
        F.sum(col(name) - term).alias(name)
        for name, term in zip(SUM_COLUMNS, corrections)
    ]


def predict_group_line(
    parent: Line, parent_cov: SymmetricMatrix
) -> tuple[Line, SymmetricMatrix]:
    """Return the best linear unbiased prediction (BLUP) of a group's line, and its covariance.

    The prediction is a precision-weighted combination of the parent's line and the group's data.
    Requires the columns added by `with_posterior_covariance`.
    """
    gram = gram_matrix()
    posterior_cov = unpack_matrix("gain")
    line = parent.plus(
        posterior_cov.times(response_vector().plus(gram.times(parent), times=-1))
    )
    identity = SymmetricMatrix(lit(1.0), lit(0.0), lit(1.0))
    shrinkage = [
        e.plus(gram.times(row), times=-1)
        for e, row in zip(identity.rows(), posterior_cov.rows())
    ]
    propagated_cov = parent_cov.between(*shrinkage)
    return line, SymmetricMatrix(
        *[
            group_term + parent_term
            for group_term, parent_term in zip(posterior_cov, propagated_cov)
        ]
    )

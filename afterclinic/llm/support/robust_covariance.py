"""Minimum covariance determinant estimates for any number of groups, in native Spark expressions.

Starting from medians and quartiles, concentration steps (Rousseeuw and Van Driessen, 1999) replace
a group's estimate with the mean and covariance of its nearest rows until the determinant stops
decreasing. A minimum variance added to the diagonal keeps the covariance invertible for
near-constant features (Boudt et al., 2020).

Small groups have too few rows to identify outliers. Each group is therefore augmented with
pseudo-observations that follow the global estimate and always belong to the group's support. Each
observed row reduces their number by 10%, so small groups shrink towards the global estimate while
large groups rely on their own data.

Each step is one pass over all rows. Moments are pre-aggregated into narrow distance bins before
the shuffle, so a group of any size is reduced to at most a few thousand rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    percentile_approx,
)

from afterclinic.llm.support.skew import join_salted
from afterclinic.llm.support.tables import store

_BINS_PER_LOG_UNIT = 50
_MIN_IMPROVEMENT = 0.01
_POOLED_ROWS_LEFT = 0.9
_NORMAL_IQR = 1.349
_BROADCAST_GROUPS = 20_000


@dataclass(frozen=True)
class _PooledPrior:
    """A prior with an empty group's pseudo-count (`rows`) and raw first and second `moments`."""

    rows: float
    moments: dict[str, float]

    def joining(self, observed_count: Column) -> Column:
        return self.rows * F.pow(_POOLED_ROWS_LEFT, observed_count)


def with_robust_distances(
    df: DataFrame,
    salt_col: str,
    min_stddevs: Sequence[float],
    support_fraction: float,
    pooled_rows: float = 20,
) -> DataFrame:
    """Add each row's squared Mahalanobis `distance` from its group's estimate, and its `log_det`.

    Args:
        df: A materialised table with a non-null `group` and a numeric array `x`. Rows with null `x`
            are excluded from the fit and get a null distance.
        salt_col: A column that varies within groups, used to salt joins on large groups.
        min_stddevs: The minimum standard deviation of each element of `x`.
        support_fraction: The fraction of a group's rows, including pseudo-observations, used for
            its estimate.
        pooled_rows: The initial number of pseudo-observations, before decay by group size.
    """
    size = len(min_stddevs)
    points = df.filter(isnotnull("x")).select("group", "x", salt_col)
    prior = _PooledPrior(0, dict.fromkeys(_moment_expressions(size), 0.0))
    # Materialise this, or Spark constant-folds the join key and falls back to a nested loop join.
    single_group = store(points.withColumn("group", lit("")))
    global_estimate, _ = _fit_group_estimates(
        single_group, salt_col, min_stddevs, support_fraction, prior
    )
    if moments := global_estimate.select(*prior.moments).collect():
        prior = _PooledPrior(pooled_rows, moments[0].asDict())
    estimates, num_groups = _fit_group_estimates(
        points, salt_col, min_stddevs, support_fraction, prior
    )
    distances = _with_distances(df, estimates, num_groups, salt_col, size, "left")
    return distances.select(*df.columns, "distance", "log_det")


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    log_terms = (
        (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        for k in range(400)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_low = chi_square_cdf(middle, degrees_of_freedom) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


def _moment_expressions(size: int) -> dict[str, str]:
    """Return SQL for the elements of `x` and their pairwise products, keyed by column name."""
    pairs = combinations_with_replacement(range(size), 2)
    products = {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}
    return {f"m{i}": f"x[{i}]" for i in range(size)} | products


def _fit_group_estimates(
    points: DataFrame,
    salt_col: str,
    min_stddevs: Sequence[float],
    support_fraction: float,
    prior: _PooledPrior,
) -> tuple[DataFrame, int]:
    """Iterate to convergence and return the per-group estimates and the number of groups."""
    estimates = store(_initial_estimates(points, min_stddevs, prior))
    converged = []
    num_groups = num_active = estimates.count()
    while num_active or not converged:
        distances = _with_distances(
            points, estimates, num_active, salt_col, len(min_stddevs), "inner"
        )
        updated = store(
            _concentration_step(distances, min_stddevs, support_fraction, prior)
        )
        # Only improving groups continue. The variance floor bounds the improvement, so all converge.
        has_improved = col("log_det") < col("log_det_before") - _MIN_IMPROVEMENT
        converged.append(updated.filter(~has_improved))
        estimates = updated.filter(has_improved)
        num_active = estimates.count()
    return reduce(DataFrame.union, converged), num_groups


def _initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float], prior: _PooledPrior
) -> DataFrame:
    size = len(min_stddevs)
    centre = []
    precisions = []
    data_weight = count("*") / (count("*") + prior.joining(count("*")))
    for i, min_stddev in enumerate(min_stddevs):
        quartiles = percentile_approx(col("x")[i], [0.25, 0.5, 0.75])
        stddev = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        mean = prior.moments[f"m{i}"]
        second_moment = prior.moments[f"m{i}_{i}"]
        centre.append(data_weight * quartiles[1] + (1 - data_weight) * mean)
        precisions.append(
            1
            / (
                data_weight * stddev**2
                + (1 - data_weight) * (second_moment - mean**2)
                + min_stddev**2
            )
        )
    diagonal = [
        precisions[i] if i == j else lit(0.0) for i, j in product(range(size), repeat=2)
    ]
    return points.groupBy("group").agg(
        array(centre).alias("centre"),
        array(diagonal).alias("precision"),
        lit(math.inf).alias("log_det"),
    )


def _with_distances(
    df: DataFrame,
    estimates: DataFrame,
    num_groups: int,
    salt_col: str,
    size: int,
    how: str,
) -> DataFrame:
    if num_groups <= _BROADCAST_GROUPS:
        joined = df.join(broadcast(estimates), "group", how)
    else:
        joined = join_salted(df, estimates, ["group"], salt_col, how)
    terms = [
        f"{1 + (i != j)} * precision[{i * size + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(size), 2)
    ]
    return joined.withColumn("distance", expr(" + ".join(terms)))


def _concentration_step(
    distances: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
    prior: _PooledPrior,
) -> DataFrame:
    """Re-estimate each group from its nearest rows, giving the boundary bin fractional weight."""
    size = len(min_stddevs)
    distance_bin = floor(_BINS_PER_LOG_UNIT * log1p("distance")).alias("shell")
    bins = distances.groupBy(
        "group", col("log_det").alias("log_det_before"), distance_bin
    ).agg(
        count("*").alias("n"),
        *[
            expr(f"sum({term}) AS {name}")
            for name, term in _moment_expressions(size).items()
        ],
    )
    group_window = Window.partitionBy("group")
    observed_count = F.sum("n").over(group_window)
    pseudo_count = prior.joining(observed_count)
    support_count = greatest(
        ceil(support_fraction * observed_count - (1 - support_fraction) * pseudo_count),
        lit(0),
    )
    preceding_count = F.sum("n").over(group_window.orderBy("shell")) - col("n")
    bin_fraction = greatest(
        least((support_count - preceding_count) / col("n"), lit(1.0)), lit(0.0)
    )
    weights = {
        "weight": bin_fraction / (support_count + pseudo_count),
        "pooled": pseudo_count / (support_count + pseudo_count),
    }
    weighted_moments = [
        f"sum(weight * {m}) + max(pooled) * {x}D AS {m}"
        for m, x in prior.moments.items()
    ]
    means = (
        bins.withColumns(weights)
        .groupBy("group", "log_det_before")
        .agg(*map(expr, weighted_moments))
    )

    # Truncating a normal distribution to its nearest points underestimates covariance by this factor.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, size), size + 2
    )
    covariance = ", ".join(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        f" + {min_stddevs[i] ** 2 * (i == j)}D"
        for i, j in product(range(size), repeat=2)
    )
    centre = array([col(f"m{i}") for i in range(size)]).alias("centre")
    inverse = inline(array(expr(_inverse_sql(f"array({covariance})", size))))
    return means.select("*", centre, inverse)


def _inverse_sql(matrix: str, size: int) -> str:
    """Build SQL for the inverse and log determinant of a flattened positive definite matrix.

    Uses Gauss-Jordan elimination.
    """
    pivot = f"m.precision[k * {size + 1}]"
    row = f"int(i / {size})"
    column = f"i % {size}"
    return f"""
        aggregate(
            sequence(0, {size - 1}),
            struct({matrix} AS precision, 0D AS log_det),
            (m, k) -> struct(
                transform(m.precision, (cell, i) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - m.precision[{row} * {size} + k]
                        * m.precision[k * {size} + {column}] / {pivot}
                END) AS precision,
                m.log_det + ln({pivot}) AS log_det))"""

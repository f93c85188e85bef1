"""Principal component analysis (PCA) of how accounts divide their time among activities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    get,
    lit,
    posexplode,
    when,
    xxhash64,
    zip_with,
)

from afterclinic.functions.numeric import zero_if_null
from afterclinic.functions.vectors import (
    array_literal,
    multiply_by_matrix,
    weighted_sum,
)
from afterclinic.operators.joins import join_lookup
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import checkpoint, materialize

# Components with variance below this threshold are treated as noise.
MIN_VARIANCE = 1e-12
# Subspace iteration uses extra basis vectors so the leading ones converge faster. It stops when
# their residuals are within this fraction of the total variance.
SPARE_DIRECTIONS, RESIDUAL_TOLERANCE = 13, 1e-6


def activity_mix_components(
    spark: SparkSession, source: Source, *, components: int = 3, max_passes: int = 200
) -> DataFrame:
    """Compute the principal components of account activity profiles.

    An account's profile is its share of positive seconds in each activity. The result has one row
    per activity and principal component of the centred profiles. Each component has unit norm, and
    its largest-magnitude `loading` is positive.

    Subspace iteration is implemented with joins, so the covariance matrix is never materialized and
    any number of activities is supported. Raises `RuntimeError` if not converged in `max_passes`.
    """
    shares, num_accounts = _activity_shares(Extracts(spark, source))
    share = col("share")
    mean = F.sum(share) / num_accounts
    activities = checkpoint(
        shares.groupBy("activity_id").agg(
            mean.alias("mean_share"),
            (F.sum(share * share) / num_accounts - mean * mean).alias("variance"),
        )
    )
    (total_variance,) = activities.agg(zero_if_null(F.sum("variance"))).first()
    if total_variance < MIN_VARIANCE:
        explained_ratios = np.zeros(0)
        axes = activities.withColumn("axes", array_literal(np.zeros(0)))
    else:
        explained_ratios, axes = _run_subspace_iteration(
            shares, activities, num_accounts, total_variance, components, max_passes
        )

    loadings = axes.select("*", posexplode("axes").alias("axis", "loading"))
    # Safe to broadcast: one row per component, regardless of input size.
    signs = loadings.groupBy("axis").agg(
        when(F.max("loading") >= -F.min("loading"), 1).otherwise(-1).alias("sign")
    )
    return (
        loadings.join(broadcast(signs), "axis")
        .filter(
            col("axis") < int(np.sum(explained_ratios * total_variance >= MIN_VARIANCE))
        )
        .select(
            (col("axis") + 1).alias("component"),
            "activity_id",
            "mean_share",
            get(array_literal(explained_ratios), "axis").alias("explained_share"),
            (col("sign") * col("loading")).alias("loading"),
        )
    )


def _activity_shares(tables: Extracts) -> tuple[DataFrame, int]:
    """Return the non-zero `share` per known account and activity, and the account count."""
    activity_seconds = checkpoint(
        tables["activity_log"]
        .filter(col("active_seconds") > 0)
        .dropna(subset=["user_id", "activity_id"])
        .groupBy("user_id", "activity_id")
        .agg(F.sum("active_seconds").alias("seconds"))
    )
    account_totals = (
        activity_seconds.groupBy("user_id")
        .agg(F.sum("seconds").alias("all_seconds"))
        .join(tables["employees"], "user_id", "left_semi")
    )
    share = (col("seconds") / col("all_seconds")).alias("share")
    shares = join_lookup(activity_seconds, account_totals, "user_id").select(
        "user_id", "activity_id", share
    )
    return checkpoint(shares), account_totals.count()


def _run_subspace_iteration(
    shares: DataFrame,
    activities: DataFrame,
    num_accounts: int,
    total_variance: float,
    components: int,
    max_passes: int,
) -> tuple[np.ndarray, DataFrame]:
    """Return the explained variance ratios, and the activities with their loadings in `axes`."""
    subspace_dim = components + SPARE_DIRECTIONS
    random_init = [
        xxhash64("activity_id", lit(n)) / 2.0**63 for n in range(subspace_dim)
    ]
    state = activities.withColumn("image", array(*random_init))
    gram = _inner_products(state, "image", "image", subspace_dim)
    for _ in range(max_passes):
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_independent = eigenvalues > 1e-13 * eigenvalues[-1]
        subspace_dim = int(is_independent.sum())
        orthonormalizer = eigenvectors[:, is_independent] / np.sqrt(
            eigenvalues[is_independent]
        )
        basis = state.withColumn(
            "basis", multiply_by_matrix("image", orthonormalizer)
        ).drop("image")
        state = checkpoint(
            _multiply_by_covariance(
                shares, materialize(basis), num_accounts, subspace_dim
            )
        )

        stacked_products = _inner_products(
            state, concat("basis", "image"), "image", subspace_dim
        )
        projected_covariance, gram = np.split(stacked_products, 2)
        variances, rotation = np.linalg.eigh(projected_covariance)
        variances = variances[::-1][:components]
        rotation = rotation[:, ::-1][:, :components]
        squared_residuals = np.diag(rotation.T @ gram @ rotation) - variances**2
        if squared_residuals.max() <= (RESIDUAL_TOLERANCE * total_variance) ** 2:
            return variances / total_variance, state.withColumn(
                "axes", multiply_by_matrix("basis", rotation)
            )
    raise RuntimeError(f"the components had not settled after {max_passes} passes")


def _multiply_by_covariance(
    shares: DataFrame, basis: DataFrame, num_accounts: int, subspace_dim: int
) -> DataFrame:
    """Add `image`, the covariance matrix times `basis`, computed from per-account scores."""
    scores = (
        join_lookup(shares, basis.select("activity_id", "basis"), "activity_id")
        .groupBy("user_id")
        .agg(weighted_sum("basis", "share", subspace_dim).alias("scores"))
    )
    products = (
        join_lookup(shares, materialize(scores), "user_id")
        .groupBy("activity_id")
        .agg(weighted_sum("scores", "share", subspace_dim).alias("products"))
    )
    image = zip_with(
        "products",
        "mean_scores",
        lambda total, mean: total / num_accounts - col("mean_share") * mean,
    )
    return (
        basis.join(products, "activity_id")
        .withColumn(
            "mean_scores",
            basis.agg(weighted_sum("basis", "mean_share", subspace_dim)).scalar(),
        )
        .select(*basis.columns, image.alias("image"))
    )


def _inner_products(
    state: DataFrame, left: Column | str, right: str, subspace_dim: int
) -> np.ndarray:
    """Collect the small matrix of inner products between two sets of vectors to the driver."""
    rows = (
        state.select(right, posexplode(left).alias("row", "entry"))
        .groupBy("row")
        .agg(weighted_sum(right, "entry", subspace_dim))
    )
    return np.array([products for _, products in sorted(rows.collect())])

"""Unsupervised quality filter that rejects outlier documents within each language and source.

Everything runs as Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asin, col, log, log1p, sqrt, when

from afterclinic.llm.support.columns import group_key, empty_if_null, with_fields
from afterclinic.llm.support.robust_covariance import (
    chi_square_quantile,
    with_robust_distances,
)
from afterclinic.llm.support.tables import store
from afterclinic.llm.text_statistics import text_counts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def evaluate_quality(
    docs: DataFrame, support_fraction: float = 0.75, false_positive_rate: float = 1e-5
) -> DataFrame:
    """Compute statistics over each document's full text and flag whether to keep it.

    A text fails the base checks if it is too short or too much of it lies in repeated windows. The
    remaining texts are used to fit a minimum covariance determinant estimate of five transformed
    statistics per (`lang`, `source`) group, and outliers by Mahalanobis distance are also rejected.

    Args:
        support_fraction: Fraction of each group assumed to be inliers.
        false_positive_rate: Fraction of a normally distributed group that would be rejected.

    Returns:
        One row per input row, including null and duplicate IDs: `doc_id`, the `BASE_COUNTS`,
        `base_failed`, `kept`, and the squared `distance`, which is null if the base checks failed.
        Null texts are treated as empty and so fail. A null language or source forms its own group.
        Smaller groups are shrunk more towards the global estimate, and groups of up to four texts
        use it alone; a large group of identical texts is kept in full. Equal distances get the
        same decision. Other columns are ignored, and empty input returns no rows.
    """
    count_cols = [*BASE_COUNTS, "n_distinct_words", "n_capitals", "n_punctuation"]
    texts_df = docs.select("doc_id", group_key("lang", "source").alias("group"), "text")
    counts_df = with_fields(texts_df, text_counts(empty_if_null("text"), *count_cols))

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    features, min_scales = zip(*_transformed_statistics())
    feature_vector = when(~base_failed, array(*features)).alias("x")
    features_df = counts_df.select(
        "doc_id",
        *BASE_COUNTS,
        base_failed.alias("base_failed"),
        "group",
        feature_vector,
    )

    threshold = chi_square_quantile(1 - false_positive_rate, len(features))
    is_inlier = (~col("base_failed") & (col("distance") <= threshold)).alias("kept")
    distances_df = with_robust_distances(
        store(features_df), "doc_id", min_scales, support_fraction
    )
    return distances_df.select(
        "doc_id", *BASE_COUNTS, "base_failed", is_inlier, "distance"
    )


def _transformed_statistics() -> list[tuple[Column, float]]:
    """Return (feature, minimum scale) pairs, transformed to be approximately normal for prose."""

    def arcsine_transform(count_col: str) -> Column:
        return asin(sqrt(col(count_col) / col("word_chars")))

    return [
        (log(col("word_chars") / col("n_words")), 0.1),
        (log1p("n_distinct_words") / log1p("n_words"), 0.02),
        (arcsine_transform("n_symbols"), 0.03),
        (arcsine_transform("n_capitals"), 0.06),
        (arcsine_transform("n_punctuation"), 0.04),
    ]

"""An interpretable, rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Boosted trees are trained on statistics of labelled texts, each decision path becomes a candidate
rule, and lasso logistic regression selects a small subset. The rules compile to one Spark
expression, so scoring is a scan with no shuffle or Python UDF. All features derive from the text.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, exp, greatest, lit, when

from afterclinic.llm.support.columns import (
    empty_if_null,
    restore_input_columns,
    prefix_input_columns,
    with_fields,
)
from afterclinic.llm.support.logistic import fit_lasso_logistic
from afterclinic.llm.support.skew import seeded_sample
from afterclinic.llm.support.tables import read_json, write_json
from afterclinic.llm.support.trees import SplitCondition, fit_boosted_trees
from afterclinic.llm.text_statistics import text_counts

# The model's features are the word count and these (numerator, denominator) count ratios.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
STATISTICS = ["n_words", *_RATIOS]

Rule = tuple[SplitCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as `intercept` plus the weight of each matching rule."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        """Load a model written by `save`."""
        model_json, weights = read_json(spark, path), {}
        for conditions, weight in model_json["rules"]:
            rule = tuple(
                SplitCondition(STATISTICS.index(name), *bound)
                for name, *bound in conditions
            )
            weights[rule] = weight
        return cls(model_json["intercept"], weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON in a new directory, referring to features by name."""
        rules = [
            (
                [
                    (STATISTICS[cond.feature], cond.threshold, cond.above)
                    for cond in rule
                ],
                weight,
            )
            for rule, weight in self.weights.items()
        ]
        write_json(spark, path, {"intercept": self.intercept, "rules": rules})

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.3f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = [
                f"{STATISTICS[cond.feature]} {'>' if cond.above else '<='} {cond.threshold:.4g}"
                for cond in rule
            ]
            lines.append(f"{weight:+.3f} if {' and '.join(conditions)}")
        return "\n".join(lines)

    def probability(self) -> Column:
        """Compile the rules into a probability expression over the `STATISTICS` columns."""
        features = [col(name) for name in STATISTICS]
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            matches_rule = reduce(
                operator.and_, [cond.column(features) for cond in rule]
            )
            log_odds += when(matches_rule, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and a `predicted` label (1 if the score is >= 0.5, else 0).

        Input columns with these names are overwritten; others pass through unchanged. Texts are
        never truncated, and null text is treated as empty. Rows are scored independently, so null
        IDs, duplicate rows and empty input need no special handling.
        """
        scored_df = _with_statistics(docs).withColumn("score", self.probability())
        predictions_df = scored_df.withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )
        return restore_input_columns(predictions_df, "score", "predicted")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 60,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on `labels` (`doc_id`, `quality` 0 or 1) and the matching texts.

    Null labels and labels with a null or unmatched ID are ignored, and training examples are
    deduplicated. With no examples, every text scores 0.5.

    Args:
        max_examples: Maximum size of the seeded training sample of labelled documents.
        max_depth: Maximum tree depth, which limits the number of conditions per rule.
        l1_penalty: Lasso regularization strength; higher values give fewer rules.
    """
    valid_labels_df = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    valid_labels_df = valid_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = broadcast(
        seeded_sample(valid_labels_df, max_examples, seed, "doc_id")
    )
    train_df = _with_statistics(
        docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    )
    train_df = train_df.select("given_doc_id", "given_quality", *STATISTICS).distinct()
    rows = train_df.orderBy(train_df.columns).limit(max_examples).collect()
    sample = np.array(rows, float).reshape(-1, 2 + len(STATISTICS))
    targets, features = sample[:, 1], sample[:, 2:]

    trees = fit_boosted_trees(
        features, targets, n_trees, max_depth, rate=0.1, share=0.5, seed=seed
    )
    rules = list(
        dict.fromkeys(_path_to_rule(path) for tree in trees for path in tree.paths())
    )
    # The lasso picks the first of any rules that match the same examples, so sort shortest first.
    rules.sort(key=len)
    rule_matrix = np.zeros((len(targets), len(rules)), bool)
    for i, rule in enumerate(rules):
        rule_matrix[:, i] = np.all([cond.holds(features) for cond in rule], axis=0)
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, l1_penalty)
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def _path_to_rule(path: tuple[SplitCondition, ...]) -> Rule:
    """Convert a tree path to a rule, keeping the last (tightest) bound per feature and direction."""
    return tuple(sorted({(cond.feature, cond.above): cond for cond in path}.values()))


def _with_statistics(docs: DataFrame) -> DataFrame:
    count_cols = dict.fromkeys(
        count_col for pair in _RATIOS.values() for count_col in pair
    )
    counts_df = with_fields(
        prefix_input_columns(docs),
        text_counts(empty_if_null("given_text"), *count_cols),
    )
    return counts_df.withColumns(
        {
            name: col(numerator) / greatest(denominator, lit(1))
            for name, (numerator, denominator) in _RATIOS.items()
        }
    )

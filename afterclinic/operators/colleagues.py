"""Count the providers who share a department with each provider, without a provider self-join.

Providers with the same department set (the `circle` column) have the same colleagues. Each set's
count is computed by inclusion-exclusion: add the counts for single departments, subtract those for
pairs, add those for triples, and so on. These counts are plain sums, so the cost is linear in
department size. The few sets with too many subsets to enumerate are instead joined to other sets
on department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from afterclinic.functions.numeric import power_of_two
from afterclinic.operators.closure import closure_series
from afterclinic.operators.joins import join_lookup
from afterclinic.sources.extracts import Extracts
from afterclinic.sources.workspace import materialize
from afterclinic.study import Study

# Largest department set whose subsets are enumerated. Affects the query plan, not the results.
MAX_SUBSET_DEPARTMENTS = 6


def department_members(tables: Extracts, study: Study) -> DataFrame:
    """Return each `prov_id` with every known `department_id` where its accounts close charts."""
    series = closure_series(tables, study)
    series = join_lookup(series, tables["departments"], "department_id", "left_semi")
    accounts = tables["employees"].select("user_id", "prov_id").dropna()
    return (
        join_lookup(series, accounts, "user_id")
        .select("prov_id", "department_id")
        .distinct()
    )


def provider_department_sets(members: DataFrame) -> DataFrame:
    """Return each `prov_id` with `circle`, the size and 128-bit hash of its department set."""
    hashes = [
        bit_xor(xxhash64(lit(seed), "department_id")).alias(seed) for seed in "ab"
    ]
    set_key = struct(count("*").alias("departments"), *hashes)
    return members.groupBy("prov_id").agg(set_key.alias("circle"))


def count_colleagues_by_label(
    members: DataFrame, providers: DataFrame, label: str
) -> DataFrame:
    """Count the `providers` who share a department with each `circle`, grouped by `label`.

    The counts include the department set's own providers.

    Args:
        members: Materialized output of `department_members`.
        providers: Materialized output of `provider_department_sets` for those members, with a
            low-cardinality label column such as a week.
    """
    set_counts = providers.groupBy("circle", label).agg(count("*").alias("providers"))
    representatives = providers.groupBy("circle").agg(F.min("prov_id").alias("prov_id"))
    set_depts = materialize(representatives.join(members, "prov_id").drop("prov_id"))
    is_small = col("circle.departments") <= MAX_SUBSET_DEPARTMENTS
    small_set_counts = _count_by_subsets(set_depts.filter(is_small), set_counts, label)

    large_sets = set_depts.filter(~is_small).withColumnRenamed("circle", "wide")
    pairs = (
        join_lookup(set_depts, large_sets, "department_id")
        .select("wide", "circle")
        .distinct()
    )
    pairs = pairs.union(pairs.filter(is_small).select("circle", "wide")).toDF(
        "asker", "circle"
    )
    large_set_counts = join_lookup(materialize(pairs), set_counts, "circle")
    counts = small_set_counts.union(
        large_set_counts.select("asker", label, "providers")
    )
    return counts.groupBy("circle", label).agg(F.sum("providers").alias("providers"))


def _count_by_subsets(
    set_depts: DataFrame, set_counts: DataFrame, label: str
) -> DataFrame:
    """Return each department set's inclusion-exclusion terms: signed provider counts per subset."""
    departments = sort_array(collect_list("department_id")).alias("own")
    department_sets = set_depts.groupBy("circle").agg(departments)
    bitmasks = explode(sequence(lit(1), power_of_two(size("own")) - 1))
    subset = F.filter("own", lambda _, i: bit_get("choice", i) == 1).alias("subset")
    subsets = materialize(
        department_sets.withColumn("choice", bitmasks).select("circle", subset)
    )
    counts = subsets.join(set_counts, "circle").groupBy("subset", label)
    counts = counts.agg(F.sum("providers").alias("providers"))
    signed = col("providers") * (size("subset") % 2 * 2 - 1)
    return join_lookup(subsets, counts, "subset").select(
        "circle", label, signed.alias("providers")
    )

"""Identity resolution for linked provider records and user accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count_if, length, lit, substr, substring_index

from afterclinic.operators.chains import find_chain_roots
from afterclinic.operators.joins import join_lookup
from afterclinic.sources.extracts import Extracts, Source

PROVIDER, ACCOUNT = "provider", "account"


def account_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group provider records and accounts into connected components to find misattributed work.

    A provider references its login account, and an account references the provider its work is
    attributed to. These references can disagree and form chains, so groups with multiple providers
    should be reviewed. Each record gets its group's provider count, account count and id (the
    minimum `kind:id` in the group).
    """
    tables = Extracts(spark, source)
    provider_edges = tables["providers"].select(
        _node_id(PROVIDER, "prov_id"), _node_id(ACCOUNT, "user_id")
    )
    account_edges = tables["employees"].select(
        _node_id(ACCOUNT, "user_id"), _node_id(PROVIDER, "prov_id")
    )
    nodes = find_chain_roots(provider_edges.union(account_edges).toDF("node", "next"))

    node_kind = substring_index("node", ":", 1)
    groups = nodes.groupBy("root").agg(
        F.min("node").alias("group_id"),
        count_if(node_kind == PROVIDER).alias("group_providers"),
        count_if(node_kind == ACCOUNT).alias("group_accounts"),
    )
    return join_lookup(nodes, groups, "root").select(
        node_kind.alias("node_kind"),
        substr("node", length(node_kind) + 2).alias("node_id"),
        "group_id",
        "group_providers",
        "group_accounts",
    )


def _node_id(node_kind: str, id_column: str) -> Column:
    return concat(lit(f"{node_kind}:"), id_column)

"""Entity resolution: link billing customer ids into accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import fold
from wattlake.operators.components import find_connected_components
from wattlake.operators.joins import null_safe_join
from wattlake.scratch import materialize


def link_accounts(records: DataFrame) -> DataFrame:
    """Return one row per customer id with its account, linking ids transitively by shared names.

    Connected components are computed over names rather than ids. All ids with the same name map
    to one node, so a customer that gets a new id on every line adds no edges. Names are linked
    only when they share an id.
    """
    date_aggs = [
        F.min("first_billed").alias("first_billed"),
        F.max("last_billed").alias("last_billed"),
    ]
    id_name_pairs = materialize(
        records.filter("customer_id <> ''")
        .withColumns(
            dict.fromkeys(["first_billed", "last_billed"], F.col("billing_date"))
        )
        .groupBy("customer_id", fold("customer_name").alias("name"))
        .agg(*date_aggs)
    )
    id_nodes = id_name_pairs.groupBy("customer_id").agg(
        F.min("name").alias("node"), *date_aggs
    )
    components = find_connected_components(
        null_safe_join(id_name_pairs, id_nodes, ["customer_id"]).select("name", "node")
    )

    # An id that has no name gets its own account.
    account_key = "struct(coalesce(root, node) AS name, IF(node IS NULL, customer_id, NULL) AS id)"
    members = id_nodes.join(components, "node", "left").withColumn(
        "account", F.expr(account_key)
    )
    non_root_counts = components.groupBy("root").count()
    accounts = (
        members.groupBy("account")
        .agg(
            F.min("customer_id").alias("account_id"),
            F.count("*").alias("account_ids"),
            *date_aggs,
        )
        .join(non_root_counts, F.expr("account.name = root"), "left")
        .withColumn(
            "account_names",
            F.expr("IF(account.name IS NULL, 0, 1 + zeroifnull(count))"),
        )
    )
    return null_safe_join(
        members.select("customer_id", "account"), accounts, ["account"]
    ).select(
        "customer_id",
        "account_id",
        "account_ids",
        "account_names",
        "first_billed",
        "last_billed",
    )
